WITH pauses AS (
    SELECT user_id, ad_id, ts, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause_ms FROM clicks
),
numbered AS (SELECT *, count(*) FILTER (pause_ms > 300000) OVER (PARTITION BY user_id ORDER BY ts) AS run FROM pauses)
SELECT user_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS click_count, count(DISTINCT ad_id) AS ad_count
FROM numbered
GROUP BY user_id, run
