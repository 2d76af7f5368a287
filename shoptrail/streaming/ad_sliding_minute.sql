SELECT epoch_ms((ms // 10000 - back) * 10000) AS window_start, count(*) AS click_count,
    count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest(range(6)) AS back FROM clicks)
GROUP BY window_start
