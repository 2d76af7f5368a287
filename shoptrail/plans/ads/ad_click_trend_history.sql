SELECT epoch_ms(end_ms) AS snapshot_end, epoch_ms(ms // 10000 * 10000) AS bucket_start, count(*) AS click_count
FROM (SELECT ms, (arrival_ms // 10000 + unnest(range(1, 7))) * 10000 AS end_ms FROM clicks)
WHERE end_ms - 10000 <= (SELECT max(arrival_ms) FROM ad_records WHERE topic = 'ads_log')
GROUP BY ALL
