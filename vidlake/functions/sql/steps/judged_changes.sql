-- Reads staged_changes.
SELECT *, concat_ws(
    ',',
    if(country IS NOT NULL, NULL, 'country'),
    if(email IS NULL OR regexp_matches(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,6}'), NULL, 'email'),
    if(fname IS NOT NULL, NULL, 'fname'),
    if(id IS NOT NULL, NULL, 'id'),
    if(lname IS NOT NULL, NULL, 'lname'),
    if(subscription IS NULL OR subscription IN ('0', '1'), NULL, 'subscription'),
    if("timestamp" >= 0 AND "timestamp" < epoch(TIMESTAMP '2100-12-25 05:30:00'), NULL, 'timestamp')
) AS failed_rules
FROM staged_changes
