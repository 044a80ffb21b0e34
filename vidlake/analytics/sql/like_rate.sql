-- uses: distinct_events
SELECT "timestamp" // 1000 - ("timestamp" % 1000 < 0)::BIGINT AS bucket, count(*) AS likes
FROM distinct_events
WHERE event = 'like' AND "timestamp" IS NOT NULL
GROUP BY bucket
