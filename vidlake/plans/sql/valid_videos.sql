-- uses: feed_uploads AS staged_uploads, judged_videos
SELECT id, name, url, try(make_timestamp(created * 1000000)) AS creation_timestamp, creator AS creator_id, private
FROM judged_videos
WHERE failed_rules = ''
