WITH active AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM actions WHERE day IS NOT NULL),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_offset, count(*) AS active_users, cohort_size,
    active_users / cohort_size AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
