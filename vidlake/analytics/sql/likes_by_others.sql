-- uses: distinct_events, creations
SELECT user_id, video_id, count(*) AS n_likes
FROM distinct_events
ANTI JOIN (SELECT user_id, video_id FROM creations) USING (user_id, video_id)
WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL
GROUP BY ALL
