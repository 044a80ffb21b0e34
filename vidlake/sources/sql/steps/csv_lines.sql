SELECT *,
       regexp_full_match(line, '[ \t\r]*') AS is_blank,
       line_no <> 1 AND NOT is_blank AS is_record,
       [
           nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
           FOR raw IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS fields,
       [try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS BIGINT) FOR field IN fields] AS integers,
       len(fields) = if(entity = 'users', 8, 6)
           AND (fields[1] IS NULL OR integers[1] IS NOT NULL)
           AND (fields[-1] IS NULL OR integers[-1] IS NOT NULL) AS fits_layout
FROM (SELECT *, 'users' AS entity FROM user_lines UNION ALL SELECT *, 'videos' FROM video_lines)
WHERE file_name LIKE '%.csv'
