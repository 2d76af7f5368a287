SELECT topic, shard, epoch_ms(arrival_ms // 3600000 * 3600000) AS arrival_hour, count(*) AS records,
    count(*) FILTER (status <> 'ok') AS invalid_lines,
    max(log_offset) - min(log_offset) + 1 - records AS missing_offsets,
    count(*) FILTER (arrival_ms - ms > 60000) AS late_lines,
    max(arrival_ms - ms) AS max_delay_ms
FROM ad_records
GROUP BY 1, 2, 3
