-- uses: distinct_events, creations, profiles, interests, tag_history
WITH dated_creations AS (SELECT user_id, video_id FROM creations WHERE "timestamp" IS NOT NULL)
SELECT user_id, count(*) FILTER (is_match) AS count_same, count(*) FILTER (NOT is_match) AS count_diff
FROM (
    SELECT user_id, EXISTS (
        SELECT 1 FROM interests JOIN tag_history USING (tag)
        WHERE interests.user_id = liked.user_id AND tag_history.video_id = liked.video_id
          AND added_timestamp <= liked."timestamp" AND coalesce(liked."timestamp" < removed_timestamp, true)
    ) AS is_match
    FROM distinct_events AS liked
    ANTI JOIN dated_creations USING (user_id, video_id)
    WHERE event = 'like' AND "timestamp" IS NOT NULL
      AND user_id IN (SELECT user_id FROM profiles) AND video_id IN (SELECT video_id FROM dated_creations)
)
GROUP BY user_id
