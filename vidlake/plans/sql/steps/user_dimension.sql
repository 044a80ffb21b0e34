-- uses: valid_changes
-- The user dimension after all changes, with the load that made each version, or null if it was stored.
SELECT user_key, id, fname, lname, email, country,
       if(is_changed, next_start IS NULL, is_active) AS is_active,
       effective_start,
       if(is_changed, coalesce(next_start, TIMESTAMP '2100-12-25 05:30:00'), effective_end) AS effective_end,
       load_no
FROM (
    SELECT *, id IN (SELECT id FROM valid_changes) AS is_changed,
           lead(effective_start) OVER (PARTITION BY id ORDER BY effective_start) AS next_start
    FROM (
        SELECT *
        FROM (
            SELECT * FROM stored_users
            UNION ALL BY NAME
            SELECT *, md5(id || '|' || "timestamp") AS user_key FROM valid_changes
        )
        QUALIFY row_number() OVER (PARTITION BY id, effective_start ORDER BY load_no NULLS FIRST, seq DESC) = 1
    )
)
