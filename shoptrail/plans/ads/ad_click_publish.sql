SELECT concat_ws(' ', ms, area, city, user_id, ad_id) AS line FROM clicks
