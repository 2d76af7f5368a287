SELECT user_id, false AS newly_banned FROM banned_users
UNION
SELECT user_id, true FROM clicks ANTI JOIN banned_users USING (user_id)
GROUP BY user_id, ad_id, date HAVING count(*) >= 100
