-- uses: event_records
SELECT file_name, count(*) FILTER (failed_rules = '') AS valid_records,
       count(*) FILTER (failed_rules <> '') AS rejected_records
FROM event_records
GROUP BY file_name
