-- uses: clean_events
SELECT event_time::DATE AS event_date, event, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, count(DISTINCT video_id) AS n_videos
FROM clean_events
GROUP BY ALL
