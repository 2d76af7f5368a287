-- Raw actions with their kind, their valid day and time (else null), and the ids of their lists.
actions AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS day,
        CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END AS ts,
        CASE WHEN click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'payment'
            WHEN search_keyword IS NOT NULL THEN 'search'
            ELSE 'view' END AS kind,
        [trim(p, ' ')::BIGINT FOR p IN string_split(order_category_ids, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')] AS ordered_categories,
        [trim(p, ' ')::BIGINT FOR p IN string_split(order_product_ids, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')] AS ordered_products,
        [trim(p, ' ')::BIGINT FOR p IN string_split(pay_category_ids, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')] AS paid_categories,
        [trim(p, ' ')::BIGINT FOR p IN string_split(pay_product_ids, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')] AS paid_products
    FROM user_visit_action
),
category_events AS NOT MATERIALIZED (
    SELECT *, unnest(CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN ordered_categories
                               WHEN 'payment' THEN paid_categories END) AS category_id
    FROM actions
),
product_clicks AS NOT MATERIALIZED (
    SELECT *, click_product_id AS product_id FROM actions WHERE kind = 'click' AND click_product_id <> -1
),
-- Rows that have a place in their session, with the row that follows.
steps AS NOT MATERIALIZED (
    SELECT session_id, ts, page_id, row_number() OVER w AS place, lead(page_id) OVER w AS next_page,
        date_diff('second', ts, lead(ts) OVER w) AS gap_s
    FROM actions
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)
),
product_moves AS NOT MATERIALIZED (
    SELECT ts, product_id AS src, lead(product_id) OVER (PARTITION BY session_id ORDER BY ts, product_id) AS dst
    FROM product_clicks
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY src <> dst
),
-- Records of both ad topics with their status and, where that is 'ok', their fields.
ad_records AS NOT MATERIALIZED (
    SELECT topic, shard, log_offset, epoch_us(arrival_time) // 1000 AS arrival_ms, string_split(line, ' ') AS f,
        CASE WHEN line IS NULL OR line = '' THEN 'empty'
            WHEN len(f) < 5 THEN 'short'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,13}') THEN 'bad_time'
            WHEN f[2] = '' OR f[3] = '' THEN 'bad_place'
            WHEN NOT (regexp_full_match(f[4], '[0-9]{1,18}') AND regexp_full_match(f[5], '[0-9]{1,18}')) THEN 'bad_id'
            ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN try_cast(f[1] AS BIGINT) END AS ms,
        epoch_ms(ms) AS ts,
        ts::DATE AS date,
        CASE WHEN status = 'ok' THEN f[2] END AS area,
        CASE WHEN status = 'ok' THEN f[3] END AS city,
        CASE WHEN status = 'ok' THEN try_cast(f[4] AS BIGINT) END AS user_id,
        CASE WHEN status = 'ok' THEN try_cast(f[5] AS BIGINT) END AS ad_id
    FROM (
        SELECT 'ads_log' AS topic, * FROM ads_log
        UNION ALL SELECT 'ad_impression_log', * FROM ad_impression_log
    )
),
clicks AS NOT MATERIALIZED (SELECT * FROM ad_records WHERE topic = 'ads_log' AND status = 'ok'),
impressions AS NOT MATERIALIZED (SELECT * FROM ad_records WHERE topic = 'ad_impression_log' AND status = 'ok'),
-- Clicks that pass the live blacklist, whose bans start after the five-second interval that earns them.
passed_clicks AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT *, arrival_ms // 5000 AS tick,
            count(*) OVER (PARTITION BY user_id, ad_id, date ORDER BY arrival_ms // 5000) AS so_far
        FROM clicks ANTI JOIN banned_users USING (user_id)
    )
    QUALIFY tick <= coalesce(min(tick) FILTER (so_far >= 100) OVER (PARTITION BY user_id), tick)
)
