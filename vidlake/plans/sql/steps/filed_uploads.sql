-- uses: csv_lines
SELECT file_name, line_no, integers[1] AS id, fields[2] AS name, fields[3] AS url,
       fields[4] AS creation_timestamp, fields[5] AS creator_id, integers[6] AS private, load_no
FROM csv_lines
WHERE entity = 'videos' AND is_record AND fits_layout
