-- Each task's conditions, with null for those that are off.
tasks AS NOT MATERIALIZED (
    SELECT task_id, nullif(start_date, '') AS first_date, nullif(end_date, '') AS last_date,
        CASE WHEN regexp_full_match(start_age, '[0-9]{1,18}') THEN try_cast(start_age AS BIGINT) END AS min_age,
        CASE WHEN regexp_full_match(end_age, '[0-9]{1,18}') THEN try_cast(end_age AS BIGINT) END AS max_age,
        nullif([trim(p, ' ') FOR p IN string_split(professionals, ',') IF trim(p, ' ') <> ''], []) AS trades,
        nullif(gender, '') AS only_gender,
        nullif([trim(p, ' ') FOR p IN string_split(keywords, ',') IF trim(p, ' ') <> ''], []) AS terms,
        nullif([trim(p, ' ')::BIGINT FOR p IN string_split(city, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')], []) AS cities,
        nullif([trim(p, ' ')::BIGINT FOR p IN string_split(category_ids, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')], []) AS categories,
        [trim(p, ' ')::BIGINT FOR p IN string_split(target_page_flow, ',')
            IF regexp_full_match(trim(p, ' '), '[0-9]{1,18}')] AS flow
    FROM task_conditions
),
-- All rows, within a task's dates, of the sessions that meet its conditions there.
task_rows AS NOT MATERIALIZED (
    SELECT task_id, a.*
    FROM tasks
    JOIN actions a ON (first_date IS NULL OR a.date >= first_date) AND (last_date IS NULL OR a.date <= last_date)
    LEFT JOIN user_info u ON u.user_id = a.user_id
    WHERE session_id IS NOT NULL
    WINDOW w AS (PARTITION BY task_id, session_id)
    QUALIFY bool_or((min_age IS NULL OR age >= min_age) AND (max_age IS NULL OR age <= max_age)
            AND (trades IS NULL OR list_contains(trades, professional))
            AND (only_gender IS NULL OR gender = only_gender)) OVER w
        AND bool_or(cities IS NULL OR list_contains(cities, city_id)) OVER w
        AND bool_or(terms IS NULL OR list_contains(terms, search_keyword)) OVER w
        AND bool_or(categories IS NULL OR list_contains(categories, click_category_id)) OVER w
)
