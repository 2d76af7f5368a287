WITH audience AS (SELECT page_id, count(*) AS views, count(DISTINCT user_id) AS users FROM actions GROUP BY page_id)
SELECT page_id, views, users,
    count(place) FILTER (place = 1) AS entries,
    count(place) FILTER (next_page IS NULL) AS exits,
    count(place) FILTER (place = 1 AND next_page IS NULL) AS bounces,
    bounces / nullif(entries, 0) AS bounce_rate
FROM audience LEFT JOIN steps USING (page_id)
GROUP BY page_id, views, users
