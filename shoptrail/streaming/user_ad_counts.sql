SELECT date, user_id, ad_id, count(*) AS click_count, min(ts) AS first_click, max(ts) AS last_click
FROM clicks
GROUP BY ALL
