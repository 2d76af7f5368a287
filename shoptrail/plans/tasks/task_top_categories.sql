SELECT task_id, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'payment') AS pay_count,
    row_number() OVER (
        PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    ) AS rank
FROM (
    SELECT task_id, session_id, kind,
        unnest(CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN ordered_categories
                         WHEN 'payment' THEN paid_categories END) AS category_id
    FROM task_rows
)
GROUP BY task_id, category_id
QUALIFY rank <= 10
