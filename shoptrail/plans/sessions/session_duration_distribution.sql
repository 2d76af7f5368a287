WITH measured AS (
    SELECT date_diff('second', min(ts), max(ts)) AS size
    FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id
),
buckets AS (
    SELECT edge::BIGINT AS bucket_from, lead(edge) OVER (ORDER BY edge) AS bucket_to
    FROM unnest([0, 1, 10, 30, 60, 180, 600, 1800]) edges(edge)
)
SELECT bucket_from, count(size) AS sessions, sessions / nullif((SELECT count(*) FROM measured), 0) AS share
FROM buckets LEFT JOIN measured ON size >= bucket_from AND (bucket_to IS NULL OR size < bucket_to)
GROUP BY bucket_from
