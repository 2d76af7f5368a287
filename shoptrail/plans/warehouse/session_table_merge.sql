SELECT session_id, min(day) AS first_date, max(day) AS last_date, min(ts) AS start_time, max(ts) AS end_time,
    count(*) AS steps,
    first(page_id ORDER BY ts, page_id) AS entry_page, last(page_id ORDER BY ts, page_id) AS exit_page
FROM actions
WHERE day IS NOT NULL AND ts IS NOT NULL AND session_id IS NOT NULL
GROUP BY session_id
