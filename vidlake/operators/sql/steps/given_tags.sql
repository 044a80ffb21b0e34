-- uses: arrivals, creations
SELECT DISTINCT video_id, tag
FROM (SELECT video_id, unnest(tags) AS tag FROM arrivals WHERE event IN ('created', 'add_tags'))
WHERE tag IS NOT NULL AND video_id IN (SELECT video_id FROM creations)
