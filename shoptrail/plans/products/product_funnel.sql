WITH mentions AS (
    SELECT kind, user_id, product_id FROM product_clicks
    UNION ALL SELECT kind, user_id, unnest(ordered_products) FROM actions WHERE kind = 'order'
    UNION ALL SELECT kind, user_id, unnest(paid_products) FROM actions WHERE kind = 'payment'
)
SELECT product_id, any_value(product_name) AS product_name, count(p.product_id) > 0 AS in_catalog,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS ordered_units,
    count(*) FILTER (kind = 'payment') AS paid_units,
    count(DISTINCT user_id) FILTER (kind = 'payment') AS paying_users
FROM product_info p FULL JOIN mentions USING (product_id)
GROUP BY 1
