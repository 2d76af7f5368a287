WITH orders AS MATERIALIZED (
    SELECT row_number() OVER () AS order_no, list_distinct(ordered_products) AS basket
    FROM actions WHERE kind = 'order' AND len(ordered_products) > 0
),
contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT order_no, unnest(basket) AS product_id FROM orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    baskets / a.holding AS confidence_a, baskets / b.holding AS confidence_b,
    count(*) * (SELECT count(*) FROM orders) / (a.holding * b.holding) AS lift
FROM contents a JOIN contents b ON a.order_no = b.order_no AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING baskets >= 3
