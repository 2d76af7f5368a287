WITH RECURSIVE units AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, kind ORDER BY ts) AS place
    FROM (
        SELECT user_id, ts, kind, unnest(if(kind = 'order', ordered_products, paid_products)) AS product_id
        FROM actions WHERE kind IN ('order', 'payment') AND ts IS NOT NULL
    )
),
-- Takes the paid units one after another. `used` ordered units have been settled so far.
walk(user_id, product_id, place, used, pay_time, settles) AS (
    SELECT DISTINCT user_id, product_id, 0, 0, NULL::TIMESTAMP, NULL::BIGINT FROM units
    UNION ALL
    SELECT w.user_id, w.product_id, p.place, coalesce(o.place, w.used), p.ts, o.place
    FROM walk w
    JOIN units p ON p.kind = 'payment' AND (p.user_id, p.product_id, p.place) = (w.user_id, w.product_id, w.place + 1)
    LEFT JOIN units o ON o.kind = 'order' AND o.ts <= p.ts
        AND (o.user_id, o.product_id, o.place) = (w.user_id, w.product_id, w.used + 1)
)
SELECT user_id, product_id, order_time, pay_time,
    CASE WHEN pay_time IS NULL THEN 'unpaid' WHEN order_time IS NULL THEN 'unmatched' ELSE 'settled' END AS status,
    count(*) AS units
FROM (SELECT user_id, product_id, place AS settles, ts AS order_time FROM units WHERE kind = 'order')
FULL JOIN (SELECT * FROM walk WHERE place > 0) USING (user_id, product_id, settles)
GROUP BY ALL
