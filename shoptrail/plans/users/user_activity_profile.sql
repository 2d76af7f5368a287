SELECT u.user_id, count(DISTINCT session_id) AS sessions, count(DISTINCT day) AS active_days, max(day) AS last_date,
    count(*) FILTER (kind = 'click') AS clicks,
    count(*) FILTER (kind = 'order') AS orders,
    count(*) FILTER (kind = 'payment') AS payments,
    (SELECT click_category_id FROM actions c WHERE c.user_id = u.user_id AND c.kind = 'click'
     GROUP BY click_category_id ORDER BY count(*) DESC, click_category_id LIMIT 1) AS top_category_id,
    (SELECT count(*) FROM clicks k WHERE k.user_id = u.user_id) AS ad_clicks,
    u.user_id IN (SELECT user_id FROM banned_users) AS banned
FROM user_info u LEFT JOIN actions a ON a.user_id = u.user_id
GROUP BY u.user_id
