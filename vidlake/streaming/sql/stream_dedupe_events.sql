-- uses: timely_arrivals
SELECT * REPLACE (if(tags IS NULL, NULL, coalesce(array_to_string(tags, ','), '')) AS tags)
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM timely_arrivals)
