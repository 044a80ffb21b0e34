-- uses: judged_users
SELECT id, fname, lname, email, country, subscription, categories, source, seq
FROM judged_users
WHERE NOT passes_strict
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source = 'update' DESC, seq DESC) = 1
