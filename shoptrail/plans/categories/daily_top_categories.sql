SELECT day AS date, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'payment') AS pay_count,
    row_number() OVER (
        PARTITION BY day ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    ) AS rank
FROM category_events
WHERE day IS NOT NULL
GROUP BY day, category_id
QUALIFY rank <= 10
