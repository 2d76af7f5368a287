SELECT category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'payment') AS pay_count,
    row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank
FROM category_events
WHERE date BETWEEN '2019-06-01' AND '2019-06-30'
GROUP BY category_id
QUALIFY rank <= 10
