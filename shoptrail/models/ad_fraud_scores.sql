WITH gaps AS (
    SELECT user_id, ms - lag(ms) OVER w AS gap_ms, area <> lag(area) OVER w AS changes_area
    FROM (SELECT DISTINCT user_id, ms, area FROM clicks)
    WINDOW w AS (PARTITION BY user_id ORDER BY ms, area)
),
unseen AS (
    SELECT user_id FROM clicks c SEMI JOIN impressions USING (ad_id)
    ANTI JOIN impressions i ON i.user_id = c.user_id AND i.ad_id = c.ad_id AND i.ms BETWEEN c.ms - 600000 AND c.ms
),
in_step AS (
    SELECT user_id FROM (SELECT DISTINCT user_id, ad_id, area, city, ms // 1000 AS moment FROM clicks)
    QUALIFY count(*) OVER (PARTITION BY ad_id, area, city, moment) > 1
),
signals AS MATERIALIZED (
    SELECT user_id, sum(n)::BIGINT AS clicks,
        (SELECT count(*) FROM gaps g WHERE g.user_id = u.user_id AND gap_ms <= 5000) AS rapid_clicks,
        (SELECT count(*) FROM gaps g WHERE g.user_id = u.user_id AND changes_area AND gap_ms <= 600000) AS area_jumps,
        max(n) - 1 AS repeat_clicks,
        (SELECT count(*) FROM unseen s WHERE s.user_id = u.user_id) AS unseen_clicks,
        (SELECT count(*) FROM in_step s WHERE s.user_id = u.user_id) AS in_step_clicks
    FROM (SELECT user_id, count(*) AS n FROM clicks GROUP BY user_id, ad_id, date) u
    GROUP BY user_id
),
deviances AS (
    SELECT user_id, signal, clicks * avg(seen / clicks) OVER (PARTITION BY signal) AS usual,
        CASE WHEN seen > usual THEN 2 * (seen * ln(seen / usual) - seen + usual) ELSE 0 END AS deviance
    FROM (UNPIVOT signals ON COLUMNS(* EXCLUDE (user_id, clicks)) INTO NAME signal VALUE seen)
),
scores AS (
    SELECT user_id, sqrt(sum(deviance)) AS score,
        last(signal ORDER BY deviance, signal) FILTER (deviance > 0) AS main_signal
    FROM deviances GROUP BY user_id
)
SELECT *, user_id IN (SELECT user_id FROM banned_users) AS banned,
    score >= 6 AND user_id NOT IN (SELECT user_id FROM banned_users) AS propose_ban
FROM signals JOIN scores USING (user_id)
