-- uses: clean_events
SELECT video_id,
       count(*) FILTER (event = 'like') AS likes,
       count(DISTINCT user_id) FILTER (event = 'like') AS likers,
       count(*) FILTER (event = 'commented') AS comments,
       count(DISTINCT user_id) FILTER (event = 'commented') AS commenters,
       likers + commenters - count(DISTINCT user_id) FILTER (event IN ('like', 'commented')) AS likers_who_comment,
       count(*) FILTER (event IN ('add_tags', 'remove_tags')) AS tag_edits,
       min(event_time) AS first_at,
       max(event_time) AS last_at
FROM clean_events
GROUP BY video_id
