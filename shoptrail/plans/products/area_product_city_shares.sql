WITH by_city AS (
    SELECT area, product_id, city_id, count(*) AS n
    FROM product_clicks JOIN city_info USING (city_id) WHERE area IS NOT NULL GROUP BY ALL
),
by_product AS (
    SELECT area, product_id, sum(n)::BIGINT AS click_count,
        list(city_id ORDER BY n DESC, city_id) AS cities, list(n ORDER BY n DESC) AS counts
    FROM by_city GROUP BY area, product_id
)
SELECT area, product_id, product_name, click_count,
    row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank,
    cities[1] AS first_city_id, counts[1] / click_count AS first_share,
    cities[2] AS second_city_id, counts[2] / click_count AS second_share,
    click_count - counts[1] - coalesce(counts[2], 0) AS other_clicks
FROM by_product LEFT JOIN product_info USING (product_id)
QUALIFY rank <= 3
