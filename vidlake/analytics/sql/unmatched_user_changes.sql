-- uses: union_user_files
SELECT *
FROM (SELECT * EXCLUDE (seq, "timestamp", load_no) FROM user_changes) AS change
ANTI JOIN union_user_files AS filed ON to_json(change) = to_json(filed)
