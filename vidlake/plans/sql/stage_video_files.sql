-- uses: filed_uploads
SELECT * EXCLUDE (load_no) FROM filed_uploads
