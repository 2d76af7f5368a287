SELECT date, area, ad_id, count(*) AS click_count FROM clicks ANTI JOIN banned_users USING (user_id) GROUP BY ALL
