-- uses: counted_likes, interests, given_tags
SELECT user_id, count(*) FILTER (is_match) AS count_same, count(*) FILTER (NOT is_match) AS count_diff
FROM (
    SELECT user_id, EXISTS (
        SELECT 1 FROM interests JOIN given_tags USING (tag)
        WHERE interests.user_id = liked.user_id AND given_tags.video_id = liked.video_id
    ) AS is_match
    FROM counted_likes AS liked
)
GROUP BY user_id
