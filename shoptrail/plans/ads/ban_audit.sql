WITH bans AS (
    SELECT user_id, epoch_ms((tick + 1) * 5000) AS banned_from, date, ad_id,
        row_number() OVER (PARTITION BY user_id ORDER BY tick, date, ad_id) AS place
    FROM passed_clicks WHERE so_far >= 100
),
passed AS (SELECT user_id, count(*) AS passed_clicks FROM passed_clicks GROUP BY user_id),
made AS (SELECT user_id, count(*) AS all_clicks FROM clicks GROUP BY user_id)
SELECT user_id, banned_from, date, ad_id, passed_clicks, all_clicks - passed_clicks AS dropped_clicks
FROM bans JOIN passed USING (user_id) JOIN made USING (user_id)
WHERE place = 1
