WITH blacklist AS (
    SELECT user_id FROM banned_users
    UNION SELECT user_id FROM clicks GROUP BY user_id, ad_id, date HAVING count(*) >= 100
)
SELECT date, ad_id, count(*) AS raw_clicks, count(b.user_id) AS void_clicks, raw_clicks - void_clicks AS net_clicks,
    count(DISTINCT b.user_id) AS void_users
FROM clicks c LEFT JOIN blacklist b ON b.user_id = c.user_id
GROUP BY date, ad_id
