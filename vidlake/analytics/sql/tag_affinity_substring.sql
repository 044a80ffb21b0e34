-- uses: counted_likes, video_tags
SELECT user_id, count(*) FILTER (is_match) AS count_same, count(*) FILTER (is_match IS NOT true) AS count_diff
FROM (
    SELECT user_id,
           categories <> ''
               AND list_bool_or([contains(tags, piece) FOR piece IN string_split(categories, ';')]) AS is_match
    FROM counted_likes JOIN video_tags USING (video_id)
)
GROUP BY user_id
