SELECT date, area, ad_id, count(*) AS click_count, count(DISTINCT city) AS city_count,
    row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, ad_id) AS rank
FROM passed_clicks
GROUP BY date, area, ad_id
QUALIFY rank <= 3
