WITH clicked AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM product_clicks GROUP BY user_id, product_id
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
    shared_products / (a.size + b.size - shared_products) AS similarity
FROM clicked a JOIN clicked b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * shared_products >= 3 * (a.size + b.size - shared_products)
