WITH peaks AS (
    SELECT user_id, max(n) AS peak, sum(n) AS total
    FROM (SELECT user_id, count(*) AS n FROM clicks GROUP BY user_id, ad_id, date) GROUP BY user_id
)
SELECT threshold::BIGINT AS threshold, count(user_id) AS users_caught, coalesce(sum(total), 0)::BIGINT AS clicks_caught,
    coalesce(sum(total), 0) / nullif((SELECT count(*) FROM clicks), 0) AS click_share
FROM unnest([5, 10, 20, 50, 100, 101, 200]) thresholds(threshold) LEFT JOIN peaks ON peak >= threshold
GROUP BY threshold
