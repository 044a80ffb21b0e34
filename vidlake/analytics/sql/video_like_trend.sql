-- uses: clean_events
SELECT *,
       sum(likes) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS likes_7d,
       sum(likes) OVER by_date::BIGINT AS likes_to_date
FROM (
    SELECT video_id, event_time::DATE AS like_date, count(*) AS likes
    FROM clean_events
    WHERE event = 'like'
    GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY video_id ORDER BY like_date)
