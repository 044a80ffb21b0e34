-- uses: interests, given_tags, like_pairs
SELECT category, n_users,
       (SELECT count(*) FROM given_tags WHERE tag = category) AS n_videos,
       (SELECT count(*) FROM given_tags JOIN like_pairs USING (video_id) WHERE tag = category) AS likes,
       (SELECT count(*) FROM given_tags JOIN like_pairs USING (video_id) JOIN interests USING (user_id, tag)
        WHERE tag = category) AS likes_by_interested
FROM (SELECT tag AS category, count(*) AS n_users FROM interests GROUP BY tag)
