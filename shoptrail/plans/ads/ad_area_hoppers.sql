SELECT date, user_id, count(*) AS jumps, min(gap_ms) AS min_gap_ms
FROM (
    SELECT date, user_id, ms - lag(ms) OVER w AS gap_ms
    FROM clicks
    WINDOW w AS (PARTITION BY user_id ORDER BY ms, area)
    QUALIFY area <> lag(area) OVER w AND gap_ms <= 600000
)
GROUP BY date, user_id
HAVING jumps >= 3
