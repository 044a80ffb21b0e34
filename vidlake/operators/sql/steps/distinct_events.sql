-- uses: arrivals
SELECT user_id, video_id, event, "timestamp", tags, comment, min(landed_at) AS landed_at
FROM arrivals
WHERE NOT (user_id IS NULL AND video_id IS NULL AND event IS NULL
           AND "timestamp" IS NULL AND tags IS NULL AND comment IS NULL)
GROUP BY ALL
