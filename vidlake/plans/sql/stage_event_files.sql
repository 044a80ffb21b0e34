-- uses: json_elements
SELECT file_name, line_no, user_id, video_id, event, "timestamp",
       if(tags IS NULL, NULL, coalesce(array_to_string(tags, ','), '')) AS tags, comment,
       if(is_envelope, element ->> '$.events', NULL) AS events,
       if(is_envelope, json_array_length(element, '$.events'), NULL)::INTEGER AS n_children
FROM json_elements
WHERE child_no = 0 AND is_object
