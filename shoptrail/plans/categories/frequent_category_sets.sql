WITH RECURSIVE orders AS MATERIALIZED (
    SELECT list_distinct(ordered_categories) AS basket FROM actions WHERE kind = 'order' AND len(ordered_categories) > 0
),
-- One row per frequent set and order that holds it. A set grows by an id above all that it has.
held AS (
    SELECT basket, []::BIGINT[] AS chosen FROM orders
    UNION ALL
    SELECT basket, list_append(chosen, id)
    FROM (SELECT *, unnest(basket) AS id FROM held)
    WHERE id > coalesce(chosen[-1], -1)
    QUALIFY count(*) OVER (PARTITION BY chosen, id) >= greatest(5, 0.003 * (SELECT count(*) FROM orders))
)
SELECT array_to_string(chosen, ',') AS category_ids, len(chosen) AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(*) FROM orders) AS support
FROM held
WHERE len(chosen) >= 2
GROUP BY chosen
