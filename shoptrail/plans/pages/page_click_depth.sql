WITH RECURSIVE site AS MATERIALIZED (SELECT DISTINCT page_id FROM actions),
links AS MATERIALIZED (
    SELECT page_id, next_page FROM steps WHERE page_id <> next_page GROUP BY page_id, next_page
    QUALIFY count(*) * 20 >= sum(count(*)) OVER (PARTITION BY page_id)
),
walks AS (
    SELECT 1::BIGINT AS page_id, 0::BIGINT AS depth, NULL::BIGINT AS via_page
    UNION
    SELECT next_page, depth + 1, page_id FROM walks JOIN links USING (page_id) WHERE depth < (SELECT count(*) FROM site)
)
SELECT * FROM site LEFT JOIN walks USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY depth, via_page) = 1
