WITH paths AS (
    SELECT session_id,
        list(page_id) OVER (PARTITION BY session_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS route
    FROM steps
    WHERE page_id IS DISTINCT FROM next_page
)
SELECT array_to_string(route, '-') AS path, count(*) AS occurrences, count(DISTINCT session_id) AS sessions,
    row_number() OVER (ORDER BY occurrences DESC, route) AS rank
FROM paths
WHERE len(route) = 4
GROUP BY route
QUALIFY rank <= 100
