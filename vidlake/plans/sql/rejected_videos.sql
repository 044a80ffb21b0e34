-- uses: feed_uploads AS staged_uploads, judged_videos
SELECT * EXCLUDE (creator, created) FROM judged_videos WHERE failed_rules <> ''
