-- uses: like_pairs
WITH RECURSIVE peeled AS (
    SELECT user_id, video_id, false AS is_stable FROM like_pairs
    UNION ALL
    SELECT user_id, video_id, bool_and(is_strong) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY video_id) >= 10 AS is_strong
        FROM peeled
        WHERE NOT is_stable
    )
    QUALIFY is_strong
)
SELECT 'user' AS kind, user_id AS id, count(*) AS degree FROM peeled WHERE is_stable GROUP BY user_id
UNION ALL
SELECT 'video', video_id, count(*) FROM peeled WHERE is_stable GROUP BY video_id
