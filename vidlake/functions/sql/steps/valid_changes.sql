-- uses: judged_changes
SELECT * EXCLUDE (failed_rules), try(make_timestamp("timestamp" * 1000000)) AS effective_start
FROM judged_changes
WHERE failed_rules = ''
