-- uses: clean_events, build_dim_users
SELECT user_id, video_id, event, event_time,
       max(effective_start) AS user_start, arg_max(country, effective_start) AS country
FROM clean_events
LEFT JOIN build_dim_users ON id = user_id AND effective_start <= event_time AND event_time < effective_end
GROUP BY user_id, video_id, event, event_time, tags, comment
