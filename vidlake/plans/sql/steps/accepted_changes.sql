-- uses: filed_changes, filed_uploads
SELECT * FROM filed_changes WHERE load_no IN (SELECT load_no FROM filed_uploads)
