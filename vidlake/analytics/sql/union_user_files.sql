SELECT * EXCLUDE (seq) FROM site_users UNION SELECT * EXCLUDE (seq) FROM user_updates
