-- Reads staged_uploads.
SELECT *,
       try_cast(regexp_extract(creator_id, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS creator,
       try_cast(regexp_extract(creation_timestamp, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS created,
       concat_ws(
           ',',
           if(created BETWEEN epoch(TIMESTAMP '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59'),
              NULL, 'creation_timestamp'),
           if(creator IS NOT NULL, NULL, 'creator_id'),
           if(id IS NOT NULL, NULL, 'id'),
           if(name IS NOT NULL, NULL, 'name'),
           if(private IN (0, 1), NULL, 'private'),
           if(regexp_matches(url, 'https?://(www.)?[A-Za-z0-9@:%._+~#?&/=]{2,256}\.[a-z]{2,6}\b'), NULL, 'url')
       ) AS failed_rules
FROM staged_uploads
