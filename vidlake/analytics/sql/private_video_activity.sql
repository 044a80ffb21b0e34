-- uses: distinct_events, feed_uploads AS staged_uploads, judged_videos
SELECT video_id, count(*) FILTER (event = 'like') AS likes, count(*) FILTER (event = 'commented') AS comments,
       count(DISTINCT user_id) AS outsiders
FROM distinct_events
ANTI JOIN judged_videos ON id = video_id AND creator = user_id
WHERE event IN ('like', 'commented') AND user_id IS NOT NULL
  AND video_id IN (SELECT id FROM video_uploads GROUP BY id HAVING count(*) = count(*) FILTER (private = 1))
GROUP BY video_id
