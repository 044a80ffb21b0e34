-- uses: user_dimension, appended_videos
SELECT 'users' AS dimension, id, effective_start AS starts_at, effective_end AS ends_at, email AS detail,
       NULL::TIMESTAMP AS creator_start
FROM user_dimension
UNION ALL
SELECT 'videos', id, creation_timestamp, NULL, url,
       (SELECT effective_start FROM user_dimension WHERE user_key = creator_key)
FROM stored_videos
UNION ALL
-- Once a creator has been changed their history has no gaps; until then the stored ends hold.
SELECT 'videos', id, creation_timestamp, NULL, url, if(
    EXISTS (SELECT 1 FROM valid_changes WHERE id = video.creator_id AND load_no <= video.load_no),
    (
        SELECT max(effective_start) FILTER (effective_start <= video.creation_timestamp)
        FROM user_dimension
        WHERE id = video.creator_id AND coalesce(load_no <= video.load_no, true)
        HAVING video.creation_timestamp < greatest(max(effective_start), TIMESTAMP '2100-12-25 05:30:00')
    ),
    (
        SELECT max(effective_start) FROM stored_users
        WHERE id = video.creator_id
          AND effective_start <= video.creation_timestamp AND video.creation_timestamp < effective_end
    )
)
FROM appended_videos AS video
