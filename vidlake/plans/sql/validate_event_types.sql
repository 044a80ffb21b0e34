-- uses: arrivals
SELECT * EXCLUDE (landed_at) REPLACE (if(tags IS NULL, NULL, coalesce(array_to_string(tags, ','), '')) AS tags)
FROM arrivals
WHERE event IN ('created', 'like', 'commented', 'add_tags', 'remove_tags')
