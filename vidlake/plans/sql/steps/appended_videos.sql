-- uses: judged_videos
SELECT DISTINCT id, name, url, try(make_timestamp(created * 1000000)) AS creation_timestamp,
       creator AS creator_id, private, load_no
FROM judged_videos
WHERE failed_rules = '' AND id NOT IN (SELECT id FROM stored_videos)
QUALIFY load_no = min(load_no) OVER (PARTITION BY id)
