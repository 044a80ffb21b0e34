-- uses: creations, distinct_events
SELECT made.video_id, made."timestamp" AS created_timestamp, added."timestamp" AS added_timestamp,
       concat(array_to_string(made.tags, ','), ',', array_to_string(added.tags, ',')) AS tags
FROM creations AS made
LEFT JOIN distinct_events AS added ON added.video_id = made.video_id AND added.event = 'add_tags'
