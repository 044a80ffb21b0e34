-- uses: filed_changes, filed_uploads
SELECT * FROM filed_uploads WHERE load_no IN (SELECT load_no FROM filed_changes)
