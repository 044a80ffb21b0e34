SELECT *
FROM (
    SELECT id, creator_id, creator_key AS old_key, (
        SELECT arg_max(user_key, effective_start) FROM stored_users
        WHERE stored_users.id = creator_id
          AND effective_start <= creation_timestamp AND creation_timestamp < effective_end
    ) AS new_key
    FROM stored_videos
)
WHERE old_key IS DISTINCT FROM new_key
