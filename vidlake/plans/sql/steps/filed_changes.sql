-- uses: csv_lines
SELECT file_name, line_no, integers[1] AS id, fields[2] AS fname, fields[3] AS lname, fields[4] AS email,
       fields[5] AS country, fields[6] AS subscription, fields[7] AS categories, integers[8] AS "timestamp",
       load_no, row_number() OVER (ORDER BY file_name, line_no) AS seq
FROM csv_lines
WHERE entity = 'users' AND is_record AND fits_layout
