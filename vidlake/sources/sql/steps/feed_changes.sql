SELECT * FROM user_changes
