SELECT page_id AS from_page, next_page AS to_page, count(*) AS hops, count(DISTINCT session_id) AS sessions,
    hops / sum(hops) OVER (PARTITION BY page_id) AS probability, avg(gap_s) AS avg_gap_s
FROM steps
WHERE next_page IS NOT NULL
GROUP BY page_id, next_page
