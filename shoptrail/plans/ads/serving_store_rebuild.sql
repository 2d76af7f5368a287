SELECT 'date:area:city:ads' AS hash_key, concat_ws('_', date, area, city, ad_id) AS field, count(*)::VARCHAR AS value
FROM clicks
GROUP BY field
UNION ALL
SELECT 'top3_ads_per_day:' || date, area, '[' || string_agg('{"' || ad_id || '":' || n || '}', ',' ORDER BY rank) || ']'
FROM (
    SELECT date, area, ad_id, count(*) AS n, row_number() OVER (PARTITION BY date, area ORDER BY n DESC, ad_id) AS rank
    FROM clicks GROUP BY date, area, ad_id
)
WHERE rank <= 3
GROUP BY date, area
