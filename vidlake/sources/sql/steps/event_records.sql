-- uses: json_elements
SELECT *,
       if(is_object, concat_ws(
           ',',
           if(event IN ('created', 'like', 'commented', 'add_tags', 'remove_tags'), NULL, 'event'),
           if("timestamp" IS NULL, 'timestamp', NULL),
           if(user_id IS NULL, 'user_id', NULL),
           if(video_id IS NULL, 'video_id', NULL)
       ), 'json') AS failed_rules
FROM json_elements
WHERE NOT is_envelope
