-- uses: feed_changes AS staged_changes, valid_changes
SELECT id, fname, lname, email, country, subscription, categories, "timestamp"
FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, load_no, seq DESC) = 1
