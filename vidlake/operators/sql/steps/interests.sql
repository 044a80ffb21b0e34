-- uses: profiles
SELECT DISTINCT user_id, tag
FROM (SELECT user_id, unnest(string_split(categories, ';')) AS tag FROM profiles)
WHERE tag <> ''
