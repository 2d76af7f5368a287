SELECT date, ad_id,
    count(*) FILTER (epoch_ms(arrival_ms) < date + INTERVAL 25 HOURS) AS click_count,
    count(*) - click_count AS late_count
FROM clicks
GROUP BY date, ad_id
