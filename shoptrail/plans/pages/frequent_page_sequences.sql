WITH RECURSIVE route AS MATERIALIZED (
    SELECT session_id, place, page_id FROM steps WHERE page_id IS DISTINCT FROM next_page
),
used AS MATERIALIZED (SELECT DISTINCT session_id FROM route),
-- One row per frequent sequence and session that holds it, with the earliest place at which it is complete.
held AS (
    SELECT session_id, []::BIGINT[] AS visited, 0::BIGINT AS place FROM used
    UNION ALL
    SELECT session_id, list_append(visited, page_id), min(r.place)
    FROM held h JOIN route r USING (session_id)
    WHERE r.place > h.place AND len(visited) < 5
    GROUP BY session_id, visited, page_id
    QUALIFY count(*) OVER (PARTITION BY visited, page_id) >= greatest(5, 0.03 * (SELECT count(*) FROM used))
)
SELECT array_to_string(visited, '-') AS pages, len(visited) AS page_count, count(*) AS sessions,
    count(*) / (SELECT count(*) FROM used) AS support
FROM held
WHERE len(visited) >= 2
GROUP BY visited
