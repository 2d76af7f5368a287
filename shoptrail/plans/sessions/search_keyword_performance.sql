WITH spans AS (
    SELECT kind, user_id, lower(trim(search_keyword, ' ')) AS keyword,
        coalesce(min(ts) FILTER (kind = 'search') OVER later, 'infinity') AS next_search,
        min(ts) FILTER (kind = 'click') OVER later AS next_click,
        min(ts) FILTER (kind = 'order') OVER later AS next_order
    FROM actions
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW later AS (PARTITION BY session_id ORDER BY epoch_ms(ts) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT keyword, count(*) AS searches, count(DISTINCT user_id) AS users,
    count(*) FILTER (next_click < next_search) AS with_click,
    count(*) FILTER (next_order < next_search) AS with_order,
    with_click / searches AS click_rate
FROM spans
WHERE kind = 'search' AND keyword <> ''
GROUP BY keyword
