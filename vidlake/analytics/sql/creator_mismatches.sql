-- uses: creations, feed_uploads AS staged_uploads, judged_videos
SELECT DISTINCT video_id, creator AS file_creator, user_id AS event_creator
FROM creations JOIN judged_videos ON id = video_id AND creator <> user_id
