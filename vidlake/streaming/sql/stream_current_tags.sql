-- uses: tag_switches
SELECT video_id, tag, max("timestamp") AS last_added
FROM tag_switches
GROUP BY video_id, tag
HAVING arg_max(is_on, "timestamp")
