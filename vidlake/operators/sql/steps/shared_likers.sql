-- uses: like_pairs
SELECT one.video_id, other.video_id AS related_id, count(*) AS common_likers
FROM like_pairs AS one
JOIN like_pairs AS other ON one.user_id = other.user_id AND one.video_id <> other.video_id
GROUP BY ALL
