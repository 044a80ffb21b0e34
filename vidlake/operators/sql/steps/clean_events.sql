-- uses: distinct_events
SELECT *, try(make_timestamp("timestamp" * 1000000)) AS event_time
FROM distinct_events
WHERE user_id IS NOT NULL AND video_id IS NOT NULL
  AND "timestamp" >= 0 AND "timestamp" < epoch(TIMESTAMP '2100-01-01')
  AND event IN ('created', 'like', 'commented', 'add_tags', 'remove_tags')
