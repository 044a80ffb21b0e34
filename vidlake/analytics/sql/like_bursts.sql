-- uses: clean_events
SELECT user_id, max(burst) AS peak_likes, first(event_time ORDER BY burst DESC, event_time) AS peak_start,
       count(*) AS total_likes
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING)
              AS burst
    FROM clean_events
    WHERE event = 'like'
)
GROUP BY user_id
HAVING peak_likes >= 20
