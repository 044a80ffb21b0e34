-- uses: like_pairs
SELECT video_id, count(*) AS likers FROM like_pairs GROUP BY video_id
