SELECT user_id, max(recent) AS peak_clicks, min(ts) AS first_alert, count(*) AS alert_clicks
FROM (
    SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY ms RANGE 59999 PRECEDING) AS recent FROM clicks
)
WHERE recent >= 20
GROUP BY user_id
