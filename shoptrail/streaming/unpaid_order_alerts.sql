WITH ordered AS (
    SELECT user_id, ts AS order_time, unnest(ordered_products) AS product_id
    FROM actions WHERE kind = 'order' AND ts IS NOT NULL
),
paid AS (SELECT user_id, ts, unnest(paid_products) AS product_id FROM actions WHERE kind = 'payment')
SELECT o.*, count(*) AS units
FROM ordered o
ANTI JOIN paid p ON p.user_id = o.user_id AND p.product_id = o.product_id
    AND p.ts BETWEEN order_time AND order_time + INTERVAL 1800 SECONDS
GROUP BY ALL
