SELECT day AS date, area, product_id, product_name, extend_info, count(*) AS click_count,
    row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, product_id) AS rank
FROM product_clicks JOIN city_info USING (city_id) LEFT JOIN product_info USING (product_id)
WHERE day IS NOT NULL AND area IS NOT NULL
GROUP BY day, area, product_id, product_name, extend_info
QUALIFY rank <= 3
