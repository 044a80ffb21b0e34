-- uses: event_records
SELECT file_name, line_no, child_no, failed_rules FROM event_records WHERE failed_rules <> ''
