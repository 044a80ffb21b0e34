-- uses: user_rows
SELECT *
FROM user_rows
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY source = 'update' DESC, seq DESC) = 1
