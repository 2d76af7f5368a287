WITH units AS (
    SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS month, coalesce(area, 'unknown') AS area,
        coalesce(extend_info, 'unknown') AS seller_type, user_id
    FROM (SELECT day, city_id, user_id, unnest(paid_products) AS product_id FROM actions WHERE kind = 'payment')
    LEFT JOIN city_info USING (city_id) LEFT JOIN product_info USING (product_id)
)
SELECT month, area, seller_type, count(*) AS paid_units, count(DISTINCT user_id) AS buyers
FROM units
GROUP BY CUBE (month, area, seller_type)
HAVING paid_units > 0
