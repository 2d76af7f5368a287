SELECT DISTINCT ts, area, city, user_id, ad_id FROM clicks
