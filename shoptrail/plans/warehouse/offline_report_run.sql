WITH june AS (SELECT * FROM actions WHERE date BETWEEN '2019-06-01' AND '2019-06-30'),
popular AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS clicks
    FROM category_events WHERE date BETWEEN '2019-06-01' AND '2019-06-30'
    GROUP BY category_id
    ORDER BY clicks DESC, count(*) FILTER (kind = 'order') DESC, count(*) FILTER (kind = 'payment') DESC, category_id
    LIMIT 10
),
hops AS (
    SELECT page_id, lead(page_id) OVER w AS to_page, epoch_ms(lead(ts) OVER w) - epoch_ms(ts) AS dwell_ms
    FROM june WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)
    QUALIFY to_page IS NOT NULL
)
SELECT 'categories' AS report, category_id AS item_id, '' AS detail, clicks::DOUBLE AS value FROM popular
UNION ALL (
    SELECT 'sessions', category_id, session_id, count(*)
    FROM june JOIN popular ON click_category_id = category_id WHERE session_id IS NOT NULL
    GROUP BY category_id, session_id
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id) <= 10
)
UNION ALL
SELECT 'conversion', page_id, to_page::VARCHAR, count(*) / (SELECT count(*) FROM june WHERE page_id = hops.page_id)
FROM hops WHERE page_id BETWEEN 1 AND 6 AND to_page = page_id + 1 GROUP BY page_id, to_page
UNION ALL
SELECT 'dwell', page_id, '', sum(dwell_ms) // count(*) FROM hops GROUP BY page_id
