-- uses: feed_changes AS staged_changes, user_dimension
SELECT * EXCLUDE (load_no) FROM user_dimension
