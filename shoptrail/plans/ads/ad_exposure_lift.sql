WITH users AS (
    SELECT user_id, count(DISTINCT day) FILTER (day < '2019-06-24') AS level,
        bool_or((kind = 'order' AND day BETWEEN '2019-07-01' AND '2019-07-07') IS TRUE) AS bought
    FROM user_info LEFT JOIN actions USING (user_id)
    GROUP BY user_id
),
seen AS (SELECT DISTINCT ad_id, user_id FROM impressions WHERE date BETWEEN '2019-06-24' AND '2019-06-30'),
audience AS (SELECT * FROM seen JOIN users USING (user_id)),
controls AS (
    SELECT ad_id, level, avg(bought::INT) AS share
    FROM (SELECT DISTINCT ad_id, level FROM audience) JOIN users USING (level) ANTI JOIN seen USING (ad_id, user_id)
    GROUP BY ad_id, level
)
SELECT ad_id, count(*) AS viewers, count(share) AS matched_viewers, count(share) FILTER (bought) AS buyers,
    coalesce(sum(share), 0) AS expected_buyers, buyers / nullif(expected_buyers, 0) AS lift
FROM audience LEFT JOIN controls USING (ad_id, level)
GROUP BY ad_id
