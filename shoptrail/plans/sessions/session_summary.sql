SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
    date_diff('second', start_time, end_time) AS duration_s, count(*) AS steps,
    count(*) FILTER (kind = 'search') AS searches, count(*) FILTER (kind = 'click') AS clicks,
    count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'payment') AS payments
FROM actions
WHERE session_id IS NOT NULL
GROUP BY session_id
