-- uses: clean_events
SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(*) FILTER (event = 'like') AS likes, count(DISTINCT video_id) AS n_videos
FROM (
    SELECT *, max(if(silence <= 1800, NULL, event_time)) OVER (PARTITION BY user_id ORDER BY "timestamp")
              AS session_start
    FROM (
        SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS silence
        FROM clean_events
    )
)
GROUP BY user_id, session_start
