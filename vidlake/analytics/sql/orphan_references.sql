-- uses: distinct_events
SELECT kind, id, count(*) AS n_events, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (
    SELECT 'user' AS kind, user_id AS id, "timestamp" FROM distinct_events
    UNION ALL
    SELECT 'video', video_id, "timestamp" FROM distinct_events
)
ANTI JOIN (
    SELECT 'user' AS kind, id FROM site_users UNION SELECT 'user', id FROM user_updates
    UNION SELECT 'video', id FROM video_uploads UNION SELECT 'video', id FROM stored_videos
) USING (kind, id)
WHERE id IS NOT NULL
GROUP BY kind, id
