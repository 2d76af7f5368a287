SELECT page_id, count(*) AS dwell_count, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM (
    SELECT page_id, epoch_ms(lead(ts) OVER (PARTITION BY session_id ORDER BY ts, page_id)) - epoch_ms(ts) AS dwell_ms
    FROM actions
    WHERE date BETWEEN '2019-06-01' AND '2019-06-30' AND session_id IS NOT NULL AND ts IS NOT NULL
)
WHERE dwell_ms IS NOT NULL
GROUP BY page_id
