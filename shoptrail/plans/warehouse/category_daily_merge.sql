SELECT ts::DATE AS action_day, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'payment') AS pay_count,
    count(*) FILTER (day > ts::DATE) AS late_count
FROM category_events
WHERE day IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
