SELECT if(a.day IS NULL, 'invalid', date) AS day, count(*) AS rows_in, count(DISTINCT a) AS rows_out,
    rows_in - rows_out AS rows_removed
FROM actions a
GROUP BY 1
