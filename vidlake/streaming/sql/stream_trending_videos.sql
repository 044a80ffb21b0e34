-- uses: timely_arrivals
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY likers DESC, video_id)::INTEGER AS rank,
       video_id, likers
FROM (
    SELECT make_timestamp((floor("timestamp" / 10800)::BIGINT - steps_back) * 10800 * 1000000) AS window_start,
           video_id, count(DISTINCT user_id) AS likers
    FROM timely_arrivals, range(8) AS slides (steps_back)
    WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
