-- uses: csv_lines
SELECT numbers[1]::BIGINT AS id, fields[2] AS name, fields[3] AS url,
       fields[4] AS creation_timestamp, fields[5] AS creator_id, numbers[6]::BIGINT AS private
FROM (
    SELECT fields, [
        try_cast(regexp_extract(field, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DECIMAL(38, 18))
        FOR field IN fields
    ] AS numbers
    FROM csv_lines
    WHERE entity = 'videos' AND is_record AND len(fields) = 6 AND list_count(fields) = 6
)
WHERE starts_with(fields[3], 'http') AND numbers[6] IN (0, 1) AND try_cast(numbers[1] AS BIGINT) = numbers[1]
