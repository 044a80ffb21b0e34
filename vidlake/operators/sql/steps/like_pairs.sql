-- uses: arrivals
SELECT DISTINCT user_id, video_id
FROM arrivals
WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL
