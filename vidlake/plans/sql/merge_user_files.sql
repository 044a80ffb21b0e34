-- uses: judged_users
SELECT id, fname, lname, email, country, subscription, nullif(categories, '') AS categories
FROM judged_users
WHERE passes_search
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY source = 'update' DESC, seq DESC) = 1
