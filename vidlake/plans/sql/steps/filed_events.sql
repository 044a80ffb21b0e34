-- uses: event_records
SELECT user_id, video_id, event, "timestamp", tags, comment, NULL::TIMESTAMP AS landed_at
FROM event_records
WHERE failed_rules = ''
