-- uses: tag_switches
SELECT video_id, tag, min("timestamp") AS added_timestamp, removed_timestamp
FROM (
    SELECT *, min(if(is_on, NULL, "timestamp")) OVER (PARTITION BY video_id, tag ORDER BY "timestamp" DESC)
              AS removed_timestamp
    FROM tag_switches
)
WHERE is_on
GROUP BY video_id, tag, removed_timestamp
