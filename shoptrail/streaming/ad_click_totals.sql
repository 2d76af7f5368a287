SELECT date, area, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
