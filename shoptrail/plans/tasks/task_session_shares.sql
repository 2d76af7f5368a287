WITH measured AS (
    SELECT task_id, unnest(['steps', 'duration_s']) AS measure,
        unnest([count(*), date_diff('second', min(ts), max(ts))]) AS size
    FROM task_rows GROUP BY task_id, session_id
),
edges AS (
    SELECT task_id, 'steps' AS measure, unnest([1, 4, 7, 10, 30, 60]::BIGINT[]) AS bucket_from FROM tasks
    UNION ALL SELECT task_id, 'duration_s', unnest([0, 1, 10, 30, 60, 180, 600, 1800]) FROM tasks
),
buckets AS (
    SELECT *, lead(bucket_from) OVER (PARTITION BY task_id, measure ORDER BY bucket_from) AS bucket_to FROM edges
)
SELECT b.task_id, b.measure, bucket_from, count(size) AS sessions,
    sessions / nullif(sum(sessions) OVER (PARTITION BY b.task_id, b.measure), 0) AS share
FROM buckets b
LEFT JOIN measured m ON m.task_id = b.task_id AND m.measure = b.measure
    AND size >= bucket_from AND (bucket_to IS NULL OR size < bucket_to)
GROUP BY b.task_id, b.measure, bucket_from
