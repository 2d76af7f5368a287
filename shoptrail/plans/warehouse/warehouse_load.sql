SELECT 'user_visit_action' AS table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count,
    figures[3] AS distinct_count
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM user_visit_action)
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)
UNION ALL
SELECT 'user_info' AS table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count,
    figures[3] AS distinct_count
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM user_info)
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)
UNION ALL
SELECT 'product_info' AS table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count,
    figures[3] AS distinct_count
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM product_info)
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)
UNION ALL
SELECT 'city_info' AS table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count,
    figures[3] AS distinct_count
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM city_info)
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)
