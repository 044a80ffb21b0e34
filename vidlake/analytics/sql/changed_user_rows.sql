SELECT * EXCLUDE (seq) FROM user_updates EXCEPT SELECT * EXCLUDE (seq) FROM site_users
