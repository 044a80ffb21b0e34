-- uses: distinct_events
SELECT * EXCLUDE (landed_at) REPLACE (if(tags IS NULL, NULL, coalesce(array_to_string(tags, ','), '')) AS tags)
FROM distinct_events
