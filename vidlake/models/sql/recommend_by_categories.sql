-- uses: interests, given_tags, like_pairs, creations, video_likers
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY likers DESC NULLS LAST, video_id)::INTEGER AS rank,
       video_id, coalesce(likers, 0) AS likers
FROM (
    SELECT user_id, video_id FROM interests JOIN given_tags USING (tag)
    EXCEPT SELECT user_id, video_id FROM like_pairs
    EXCEPT SELECT user_id, video_id FROM creations
)
ANTI JOIN video_uploads ON id = video_id AND private = 1
LEFT JOIN video_likers USING (video_id)
QUALIFY rank <= 5
