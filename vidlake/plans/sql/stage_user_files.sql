-- uses: filed_changes
SELECT * EXCLUDE (load_no, seq) FROM filed_changes
