-- uses: counted_likes, given_tags, interests
SELECT user_id, video_id, count(*) AS n_likes, categories, coalesce(matching, '') AS matching_tags
FROM counted_likes
LEFT JOIN (
    SELECT user_id, video_id, string_agg(tag, ',' ORDER BY tag) AS matching
    FROM (SELECT DISTINCT user_id, video_id FROM counted_likes)
    JOIN interests USING (user_id)
    JOIN given_tags USING (video_id, tag)
    GROUP BY ALL
) USING (user_id, video_id)
GROUP BY ALL
