-- uses: feed_uploads AS staged_uploads, appended_videos
SELECT * FROM stored_videos
UNION ALL BY NAME
SELECT * EXCLUDE (load_no), (
    SELECT arg_max(user_key, effective_start) FROM stored_users
    WHERE stored_users.id = creator_id AND effective_start <= creation_timestamp AND creation_timestamp < effective_end
) AS creator_key
FROM appended_videos
