-- uses: shared_likers
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY common_likers DESC, related_id)::INTEGER AS rank,
       related_id, common_likers
FROM shared_likers
WHERE common_likers >= 3
QUALIFY rank <= 5
