SELECT date_trunc('hour', ts) AS hour_start, product_id, product_name, count(*) AS click_count,
    row_number() OVER (PARTITION BY hour_start ORDER BY click_count DESC, product_id) AS rank
FROM product_clicks LEFT JOIN product_info USING (product_id)
WHERE ts IS NOT NULL
GROUP BY hour_start, product_id, product_name
QUALIFY rank <= 5
