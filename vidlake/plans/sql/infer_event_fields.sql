-- uses: json_elements
SELECT if(child_no = 0, 'line', 'child') AS level, member.key AS field,
       CASE
           WHEN member.type LIKE '%BIGINT' AND try_cast(member.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
           WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           WHEN member.type = 'VARCHAR' THEN 'string'
           ELSE lower(member.type)
       END AS json_type,
       count(*) AS n_objects
FROM json_elements, json_each(element) AS member
WHERE is_object
GROUP BY ALL
