SELECT epoch_ms(ms // 10000 * 10000) AS bucket_start, count(*) AS click_count
FROM clicks
WHERE arrival_ms >= (SELECT (max(arrival_ms) // 10000 + 1) * 10000 - 60000 FROM ad_records WHERE topic = 'ads_log')
GROUP BY bucket_start
