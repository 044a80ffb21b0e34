-- uses: clean_events
SELECT made.video_id, made.user_id AS creator_id, made.event_time AS created_at,
       count(liked.user_id) AS early_likes, min(liked."timestamp" - made."timestamp") AS first_like_seconds
FROM (SELECT DISTINCT video_id, user_id, "timestamp", event_time FROM clean_events WHERE event = 'created') AS made
LEFT JOIN clean_events AS liked
  ON liked.event = 'like' AND liked.video_id = made.video_id AND liked.user_id <> made.user_id
 AND liked."timestamp" >= made."timestamp" AND liked."timestamp" < made."timestamp" + 86400
GROUP BY ALL
