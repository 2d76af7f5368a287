WITH selected AS MATERIALIZED (SELECT task_id, session_id, ts, page_id FROM task_rows),
pairs AS (
    SELECT task_id, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY ts, page_id) AS to_page
    FROM selected WHERE ts IS NOT NULL
),
wanted AS (SELECT task_id, unnest(flow) AS from_page, unnest(flow[2:]) AS to_page FROM tasks),
viewed AS (SELECT task_id, page_id AS from_page, count(*) AS views FROM selected GROUP BY task_id, page_id)
SELECT task_id, from_page, to_page, count(*) AS hops, views, hops / views AS rate
FROM pairs SEMI JOIN wanted USING (task_id, from_page, to_page) JOIN viewed USING (task_id, from_page)
GROUP BY task_id, from_page, to_page, views
