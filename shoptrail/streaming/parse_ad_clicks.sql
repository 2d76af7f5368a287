SELECT shard, log_offset, status, ts, area, city, user_id, ad_id FROM ad_records WHERE topic = 'ads_log'
