SELECT epoch_ms((ms // 600000 - back) * 600000) AS window_start, area, city,
    count(*) FILTER (topic = 'ad_impression_log') AS impressions, count(*) FILTER (topic = 'ads_log') AS clicks
FROM (SELECT *, unnest(range(6)) AS back FROM ad_records WHERE status = 'ok')
GROUP BY ALL
