WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, product_id, count(*) AS click_count
    FROM product_clicks WHERE day IS NOT NULL GROUP BY ALL
)
SELECT w.*, coalesce(p.click_count, 0) AS previous_count, w.click_count - previous_count AS gain,
    row_number() OVER (PARTITION BY w.week_start ORDER BY gain DESC, w.product_id) AS rank
FROM weekly w LEFT JOIN weekly p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
WHERE gain > 0 AND w.week_start > (SELECT min(week_start) FROM weekly)
QUALIFY rank <= 20
