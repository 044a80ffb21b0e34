-- uses: distinct_events, creations
SELECT video_id, user_id,
       count(*) FILTER (event = 'add_tags') AS n_adds, count(*) FILTER (event = 'remove_tags') AS n_removes
FROM distinct_events
ANTI JOIN (SELECT video_id, user_id FROM creations) USING (video_id, user_id)
WHERE event IN ('add_tags', 'remove_tags') AND user_id IS NOT NULL
  AND video_id IN (SELECT video_id FROM creations WHERE user_id IS NOT NULL)
GROUP BY video_id, user_id
