-- uses: shared_likers, video_likers
SELECT a.video_id AS video_a, b.video_id AS video_b,
       common_likers / (a.likers + b.likers - common_likers) AS similarity
FROM shared_likers AS shared
JOIN video_likers AS a ON a.video_id = shared.video_id
JOIN video_likers AS b ON b.video_id = shared.related_id
WHERE video_a < video_b AND a.likers >= 5 AND b.likers >= 5 AND similarity >= 0.5
