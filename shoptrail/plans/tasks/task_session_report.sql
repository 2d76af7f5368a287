WITH selected AS MATERIALIZED (SELECT task_id, session_id, user_id, ts FROM task_rows),
durations AS (
    SELECT task_id, avg(duration_s) AS avg_duration_s
    FROM (
        SELECT task_id, date_diff('second', min(ts), max(ts)) AS duration_s FROM selected GROUP BY task_id, session_id
    )
    GROUP BY task_id
)
SELECT task_id, count(DISTINCT session_id) AS sessions, count(session_id) AS actions, count(DISTINCT user_id) AS users,
    actions / nullif(sessions, 0) AS avg_steps, avg_duration_s
FROM tasks LEFT JOIN selected USING (task_id) LEFT JOIN durations USING (task_id)
GROUP BY task_id, avg_duration_s
