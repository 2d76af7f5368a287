WITH active AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM actions WHERE day IS NOT NULL GROUP BY user_id, day
)
SELECT date, count(*) FILTER (day = date) AS daily_users,
    count(DISTINCT user_id) FILTER (day >= date - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(*) FILTER (first_day = date) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS date FROM active) JOIN active ON day BETWEEN date - 29 AND date
GROUP BY date
