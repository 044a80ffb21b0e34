-- uses: json_lines
-- Every non-blank line as child 0, and every child of an envelope, with its typed event fields.
SELECT *,
       coalesce(json_type(element) = 'OBJECT', false) AS is_object,
       if(json_type(element, '$.user_id') LIKE '%BIGINT', try_cast(element ->> '$.user_id' AS BIGINT), NULL)
           AS user_id,
       if(json_type(element, '$.video_id') LIKE '%BIGINT', try_cast(element ->> '$.video_id' AS BIGINT), NULL)
           AS video_id,
       element ->> '$.event' AS event,
       if(json_type(element, '$.timestamp') LIKE '%BIGINT', try_cast(element ->> '$.timestamp' AS BIGINT), NULL)
           AS "timestamp",
       if(json_type(element, '$.tags') = 'ARRAY', element ->> '$.tags[*]', NULL) AS tags,
       element ->> '$.comment' AS comment
FROM (
    SELECT file_name, line_no, is_envelope, 0 AS child_no, document AS element FROM json_lines WHERE is_record
    UNION ALL
    SELECT file_name, line_no, false, generate_subscripts(children, 1)::INTEGER, unnest(children)
    FROM (SELECT *, json_extract(document, '$.events[*]') AS children FROM json_lines WHERE is_envelope)
)
