SELECT category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'payment') AS pay_count,
    count(DISTINCT user_id) FILTER (kind = 'payment') AS paying_users,
    order_count / nullif(click_count, 0) AS order_rate,
    pay_count / nullif(order_count, 0) AS pay_rate
FROM category_events
GROUP BY category_id
