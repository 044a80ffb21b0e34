SELECT id, effective_start AS changed_at, attribute, lag(new_value) OVER history AS old_value, new_value
FROM (
    SELECT id, effective_start, unnest(['fname', 'lname', 'email', 'country']) AS attribute,
           unnest([fname, lname, email, country]) AS new_value
    FROM stored_users
)
WINDOW history AS (PARTITION BY id, attribute ORDER BY effective_start)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
