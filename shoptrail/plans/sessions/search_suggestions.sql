WITH offered AS (
    SELECT lower(trim(search_keyword, ' ')) AS keyword, count(DISTINCT user_id) AS users
    FROM actions WHERE kind = 'search' GROUP BY keyword HAVING users >= 2
)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY users DESC, keyword) AS rank, keyword, users
FROM (SELECT *, left(keyword, unnest(range(1, length(keyword) + 1))) AS typed FROM offered)
QUALIFY rank <= 5
