WITH RECURSIVE attendance AS MATERIALIZED (
    SELECT DISTINCT user_id, ad_id, area, city, ms // 1000 AS moment FROM clicks
),
linked AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other
    FROM attendance a JOIN attendance b USING (ad_id, area, city, moment)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL HAVING count(*) >= 3
),
reached AS (
    SELECT user_id, user_id AS member FROM linked
    UNION
    SELECT r.user_id, other FROM reached r JOIN linked l ON l.user_id = member
)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM linked l WHERE l.user_id = r.user_id) AS links
FROM reached r
GROUP BY user_id
