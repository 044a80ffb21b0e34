SELECT user_id, video_id, event, "timestamp", tags, comment, landed_at
FROM activity_log
WHERE events IS NULL
UNION ALL
SELECT child.user_id, child.video_id, child.event, child."timestamp", child.tags, child.comment, landed_at
FROM (SELECT unnest(events) AS child, landed_at FROM activity_log)
