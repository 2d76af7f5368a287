WITH june AS (SELECT * FROM actions WHERE date BETWEEN '2019-06-01' AND '2019-06-30'),
pairs AS (
    SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page
    FROM june WHERE session_id IS NOT NULL AND ts IS NOT NULL
),
viewed AS (SELECT page_id AS from_page, count(*) AS views FROM june GROUP BY page_id)
SELECT from_page, to_page, count(*) AS hops, views, hops / views AS rate
FROM pairs JOIN viewed USING (from_page)
WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1
GROUP BY from_page, to_page, views
