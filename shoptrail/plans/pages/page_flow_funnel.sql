WITH RECURSIVE visits AS MATERIALIZED (SELECT session_id, place, page_id FROM steps),
reached AS (
    SELECT DISTINCT session_id, 0::BIGINT AS stage, 0::BIGINT AS place FROM visits
    UNION ALL
    SELECT session_id, stage + 1, min(v.place)
    FROM reached r JOIN visits v USING (session_id)
    WHERE stage < 7 AND page_id = stage + 1 AND v.place > r.place
    GROUP BY session_id, stage
)
SELECT stage, stage AS page_id, count(session_id) AS sessions,
    sessions / nullif(lag(sessions) OVER (ORDER BY stage), 0) AS step_rate,
    sessions / nullif(first_value(sessions) OVER (ORDER BY stage), 0) AS overall_rate
FROM range(1, 8) flow(stage) LEFT JOIN reached USING (stage)
GROUP BY stage
