SELECT date, ad_id,
    count(*) FILTER (topic = 'ad_impression_log') AS impressions,
    count(DISTINCT user_id) FILTER (topic = 'ad_impression_log') AS viewers,
    count(*) FILTER (topic = 'ads_log') AS clicks,
    count(DISTINCT user_id) FILTER (topic = 'ads_log') AS clickers,
    clicks / nullif(impressions, 0) AS click_rate,
    impressions / nullif(viewers, 0) AS frequency
FROM ad_records ANTI JOIN banned_users USING (user_id)
WHERE status = 'ok'
GROUP BY date, ad_id
