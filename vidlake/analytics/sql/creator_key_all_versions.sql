-- uses: feed_uploads AS staged_uploads, judged_videos
SELECT DISTINCT video.id AS video_id, creator AS creator_id, user_key AS creator_key, effective_start
FROM judged_videos AS video
LEFT JOIN stored_users ON stored_users.id = creator
WHERE video.id IS NOT NULL AND creator IS NOT NULL
