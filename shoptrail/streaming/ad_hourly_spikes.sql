WITH hourly AS (SELECT ad_id, date_trunc('hour', ts) AS hour_start, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT h.*, coalesce(sum(p.click_count), 0)::BIGINT AS previous_clicks
FROM hourly h
LEFT JOIN hourly p
    ON p.ad_id = h.ad_id AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOURS
WHERE h.hour_start >= (SELECT min(hour_start) + INTERVAL 24 HOURS FROM hourly)
GROUP BY h.ad_id, h.hour_start, h.click_count
HAVING h.click_count >= 20 AND 24 * h.click_count >= 5 * previous_clicks
