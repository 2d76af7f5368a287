SELECT shard, log_offset, ts, area, city, user_id, ad_id FROM passed_clicks
