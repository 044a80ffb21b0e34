-- uses: feed_changes AS staged_changes, judged_changes, feed_uploads AS staged_uploads, judged_videos
SELECT input, load_no, rule, count(*) AS n_rows,
       count(*) FILTER (list_contains(string_split(failed_rules, ','), rule)) AS n_failed
FROM (
    SELECT 'user_changes' AS input, load_no, failed_rules,
           unnest(['id', 'fname', 'lname', 'email', 'country', 'subscription', 'timestamp']) AS rule
    FROM judged_changes
    UNION ALL
    SELECT 'video_uploads', load_no, failed_rules,
           unnest(['id', 'name', 'url', 'creation_timestamp', 'creator_id', 'private'])
    FROM judged_videos
)
GROUP BY ALL
