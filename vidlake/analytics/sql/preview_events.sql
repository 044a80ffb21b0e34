-- uses: distinct_events
SELECT row_number() OVER (ORDER BY landed_at, "timestamp", user_id, video_id, event)::INTEGER AS position,
       landed_at, "timestamp", user_id, video_id, event
FROM distinct_events
QUALIFY position <= 5
