WITH orders AS MATERIALIZED (
    SELECT row_number() OVER () AS order_no, user_id, epoch_ms(ts) AS order_ms
    FROM actions WHERE kind = 'order' AND ts IS NOT NULL
),
credited AS (
    SELECT user_id, ad_id, order_ms - ms AS lag_ms
    FROM orders JOIN clicks USING (user_id)
    WHERE lag_ms BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY ms DESC, ad_id) = 1
)
SELECT ad_id, count(*) AS orders, count(DISTINCT user_id) AS buyers, avg(lag_ms) / 1000 AS avg_lag_s
FROM credited
GROUP BY ad_id
