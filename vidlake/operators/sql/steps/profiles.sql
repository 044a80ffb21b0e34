-- uses: user_rows
SELECT id AS user_id, country, subscription, categories
FROM user_rows
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source = 'update' DESC, seq DESC) = 1
