-- uses: feed_changes AS staged_changes, valid_changes
SELECT * EXCLUDE (effective_start) FROM valid_changes
