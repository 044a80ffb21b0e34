-- uses: creations
SELECT video_id, user_id AS creator_id
FROM creations
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY "timestamp" NULLS LAST, user_id) = 1
