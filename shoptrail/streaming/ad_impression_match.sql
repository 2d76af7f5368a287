SELECT c.shard, c.log_offset, c.user_id, c.ad_id, c.ts AS click_time, max(i.ts) AS impression_time,
    min(c.ms - i.ms) AS delay_ms
FROM clicks c
LEFT JOIN impressions i ON i.user_id = c.user_id AND i.ad_id = c.ad_id AND i.ms BETWEEN c.ms - 600000 AND c.ms
GROUP BY ALL
