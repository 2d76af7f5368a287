SELECT day AS date, user_id, session_id, page_id, ts AS action_time, kind, search_keyword,
    nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
    ordered_categories AS order_category_ids, ordered_products AS order_product_ids,
    paid_categories AS pay_category_ids, paid_products AS pay_product_ids, city_id
FROM actions
WHERE day IS NOT NULL AND ts IS NOT NULL AND session_id IS NOT NULL
