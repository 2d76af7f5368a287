WITH findings AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (day IS NULL) AS bad_date,
        count(*) FILTER (ts IS NULL) AS bad_time,
        count(*) FILTER (session_id IS NULL) AS no_session,
        count(*) FILTER (day <> ts::DATE) AS date_mismatch,
        count(*) FILTER ((click_category_id <> -1)::INT + (search_keyword IS NOT NULL)::INT
            + (order_category_ids IS NOT NULL)::INT + (pay_category_ids IS NOT NULL)::INT >= 2) AS several_kinds,
        count(*) FILTER (len(ordered_categories) < len(string_split(order_category_ids, ','))
            OR len(ordered_products) < len(string_split(order_product_ids, ','))
            OR len(paid_categories) < len(string_split(pay_category_ids, ','))
            OR len(paid_products) < len(string_split(pay_product_ids, ','))) AS bad_list,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(*) FILTER (click_product_id <> -1
            AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
        count(*) - count(DISTINCT a) AS repeated_row
    FROM actions a
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT findings ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
