-- uses: distinct_events
SELECT event, count(*) AS n_events FROM distinct_events GROUP BY event
