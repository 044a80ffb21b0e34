-- uses: distinct_events, creations, profiles
SELECT user_id, video_id, "timestamp", categories
FROM distinct_events
JOIN profiles USING (user_id)
ANTI JOIN (SELECT user_id, video_id FROM creations) USING (user_id, video_id)
WHERE event = 'like' AND video_id IN (SELECT video_id FROM creations)
