SELECT arg_min(user_key, effective_start) AS user_key, id, fname, lname, email, country,
       arg_max(is_active, effective_start) AS is_active, min(effective_start) AS effective_start,
       arg_max(effective_end, effective_start) AS effective_end, count(*) AS n_versions
FROM (
    SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY id ORDER BY effective_start) AS run
    FROM (
        SELECT *,
               lag((effective_end, fname, lname, email, country)) OVER (PARTITION BY id ORDER BY effective_start)
                   IS DISTINCT FROM (effective_start, fname, lname, email, country) AS opens_run
        FROM stored_users
    )
)
GROUP BY id, run, fname, lname, email, country
