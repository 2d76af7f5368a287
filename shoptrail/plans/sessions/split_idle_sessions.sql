SELECT session_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, count(*) AS steps
FROM (
    SELECT *, 1 + count(*) FILTER (gap_s > 1800)
        OVER (PARTITION BY session_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS visit_no
    FROM steps
)
GROUP BY session_id, visit_no
