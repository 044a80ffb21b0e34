-- uses: given_tags, video_likers
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY likers DESC, video_id)::INTEGER AS rank, video_id, likers
FROM given_tags JOIN video_likers USING (video_id)
WHERE tag <> ''
QUALIFY rank <= 10
