-- uses: arrivals
SELECT video_id, tag, "timestamp", bool_and(event <> 'remove_tags') AS is_on
FROM (SELECT video_id, event, "timestamp", unnest(tags) AS tag FROM arrivals)
WHERE event IN ('created', 'add_tags', 'remove_tags')
  AND video_id IS NOT NULL AND "timestamp" IS NOT NULL AND tag IS NOT NULL
GROUP BY ALL
