SELECT * FROM site_users WHERE id IN (SELECT id FROM user_updates)
