-- uses: video_creators, like_pairs
SELECT creator_id, count(DISTINCT made.video_id) AS n_videos, count(user_id) AS likes,
       count(DISTINCT user_id) AS fans, rank() OVER (ORDER BY fans DESC) AS rank
FROM video_creators AS made
LEFT JOIN like_pairs ON like_pairs.video_id = made.video_id AND user_id <> creator_id
GROUP BY creator_id
