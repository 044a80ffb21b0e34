-- uses: creations, given_tags
SELECT video_id, coalesce(string_agg(tag, ',' ORDER BY tag), '') AS tags
FROM (SELECT DISTINCT video_id FROM creations)
LEFT JOIN given_tags USING (video_id)
GROUP BY video_id
