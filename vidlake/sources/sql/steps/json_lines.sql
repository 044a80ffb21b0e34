SELECT *,
       NOT regexp_full_match(line, '[ \t\r]*') AS is_record,
       if(json_valid(line), line, 'null')::JSON AS document,
       json_type(document) = 'OBJECT' AS is_object,
       is_object AND coalesce(json_type(document, '$.events') = 'ARRAY', false) AS is_envelope
FROM event_lines
WHERE file_name LIKE '%.jsonl'
