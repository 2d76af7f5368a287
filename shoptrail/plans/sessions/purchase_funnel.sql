WITH with_click AS (
    SELECT session_id, ts, kind, min(ts) FILTER (kind = 'click') OVER (PARTITION BY session_id) AS clicked_at
    FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
),
with_order AS (
    SELECT *, min(ts) FILTER (kind = 'order' AND ts >= clicked_at) OVER (PARTITION BY session_id) AS ordered_at
    FROM with_click
),
progress AS (
    SELECT min(ts)::DATE AS start_day, clicked_at, ordered_at,
        min(ts) FILTER (kind = 'payment' AND ts >= ordered_at) AS paid_at
    FROM with_order GROUP BY session_id, clicked_at, ordered_at
)
SELECT start_day, count(*) AS sessions, count(clicked_at) AS clicked, count(ordered_at) AS ordered,
    count(paid_at) AS paid, paid / sessions AS conversion
FROM progress
GROUP BY start_day
