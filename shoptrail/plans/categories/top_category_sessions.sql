WITH june AS (SELECT * FROM category_events WHERE date BETWEEN '2019-06-01' AND '2019-06-30'),
popular AS (
    SELECT category_id FROM june GROUP BY category_id
    ORDER BY count(*) FILTER (kind = 'click') DESC, count(*) FILTER (kind = 'order') DESC,
        count(*) FILTER (kind = 'payment') DESC, category_id
    LIMIT 10
)
SELECT category_id, session_id, count(*) AS click_count,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
FROM june SEMI JOIN popular USING (category_id)
WHERE kind = 'click' AND session_id IS NOT NULL
GROUP BY category_id, session_id
QUALIFY rank <= 10
