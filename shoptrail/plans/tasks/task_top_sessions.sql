WITH mentions AS MATERIALIZED (
    SELECT task_id, session_id, kind,
        unnest(CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN ordered_categories
                         WHEN 'payment' THEN paid_categories END) AS category_id
    FROM task_rows
),
popular AS (
    SELECT task_id, category_id FROM mentions GROUP BY task_id, category_id
    QUALIFY row_number() OVER (
        PARTITION BY task_id
        ORDER BY count(*) FILTER (kind = 'click') DESC, count(*) FILTER (kind = 'order') DESC,
            count(*) FILTER (kind = 'payment') DESC, category_id
    ) <= 10
)
SELECT task_id, category_id, session_id, count(*) AS click_count,
    row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id) AS rank
FROM mentions SEMI JOIN popular USING (task_id, category_id)
WHERE kind = 'click'
GROUP BY task_id, category_id, session_id
QUALIFY rank <= 10
