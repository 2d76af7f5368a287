SELECT task_id, session_id, count(*) AS steps FROM task_rows GROUP BY task_id, session_id
