SELECT day AS date, count(*) AS actions, count(*) FILTER (kind = 'click') AS clicks,
    count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'payment') AS payments,
    count(*) FILTER (kind = 'search') AS searches, count(*) FILTER (kind = 'view') AS plain_views,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM actions
WHERE day IS NOT NULL
GROUP BY day
