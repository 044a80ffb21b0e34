-- uses: csv_lines
WITH cells AS (
    SELECT entity, file_name, line_no, is_record, len(fields) AS width,
           generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS cell, unnest(integers) AS whole
    FROM csv_lines
    WHERE NOT is_blank
),
counts AS (
    SELECT entity, file_name, position, coalesce(head.cell, '') AS column_name,
           count(body.cell) AS n_values, count(body.whole) AS n_integers,
           count(*) FILTER (NOT regexp_full_match(body.cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
               AS n_text
    FROM (SELECT * FROM cells WHERE line_no = 1) AS head
    LEFT JOIN (SELECT * FROM cells WHERE is_record) AS body USING (entity, file_name, width, position)
    GROUP BY ALL
)
SELECT entity, file_name, position, column_name,
       CASE WHEN n_values = 0 OR n_text > 0 THEN 'string' WHEN n_integers = n_values THEN 'bigint' ELSE 'double' END
           AS inferred_type,
       n_values, n_text
FROM counts
