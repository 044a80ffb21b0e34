-- uses: arrivals, distinct_events
SELECT landing.landed_at, n_arrivals AS arrivals,
       count(fresh.landed_at) AS new_events,
       n_arrivals - new_events AS repeats,
       count(*) FILTER ("timestamp" < epoch(landing.landed_at) - 10800) AS late_events,
       count(*) FILTER ("timestamp" > epoch(landing.landed_at)) AS future_events
FROM (
    SELECT landed_at, count(*) AS n_arrivals
    FROM arrivals
    WHERE NOT (user_id IS NULL AND video_id IS NULL AND event IS NULL
               AND "timestamp" IS NULL AND tags IS NULL AND comment IS NULL)
    GROUP BY landed_at
) AS landing
LEFT JOIN distinct_events AS fresh ON fresh.landed_at = landing.landed_at
GROUP BY landing.landed_at, n_arrivals
