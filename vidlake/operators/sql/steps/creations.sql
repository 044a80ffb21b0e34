-- uses: distinct_events
SELECT * FROM distinct_events WHERE event = 'created' AND video_id IS NOT NULL
