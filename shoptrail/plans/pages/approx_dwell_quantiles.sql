SELECT page_id, len(dwells) AS dwell_count,
    dwells[ceil(0.5 * dwell_count)::BIGINT] AS p50_ms,
    dwells[ceil(0.9 * dwell_count)::BIGINT] AS p90_ms,
    dwells[ceil(0.99 * dwell_count)::BIGINT] AS p99_ms
FROM (SELECT page_id, list_sort(list(gap_s * 1000)) AS dwells FROM steps WHERE gap_s IS NOT NULL GROUP BY page_id)
