-- uses: filed_events AS arrivals, event_types, like_rate, tag_affinity
SELECT 'event_types' AS report, event AS item, n_events AS n, NULL::BIGINT AS n_diff FROM event_types
UNION ALL
SELECT 'like_rate', bucket::VARCHAR, likes, NULL FROM like_rate
UNION ALL
SELECT 'tag_affinity', user_id::VARCHAR, count_same, count_diff FROM tag_affinity
