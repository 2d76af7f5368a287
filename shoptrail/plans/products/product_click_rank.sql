WITH RECURSIVE links AS MATERIALIZED (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM product_moves GROUP BY src, dst
),
nodes AS MATERIALIZED (SELECT src AS product_id FROM links UNION SELECT dst FROM links),
-- Links of no weight keep the products that nothing leads to.
flows AS MATERIALIZED (SELECT * FROM links UNION ALL SELECT product_id, product_id, 0 FROM nodes),
scores AS (
    SELECT 0 AS iteration, product_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, dst,
        0.15 / count(*) OVER () + 0.85 * (sum(score * share) + (1 - sum(sum(score * share)) OVER ()) / count(*) OVER ())
    FROM scores JOIN flows ON src = product_id
    WHERE iteration < 20
    GROUP BY iteration, dst
)
SELECT product_id, score FROM scores WHERE iteration = 20
