SELECT user_key, problem, id, effective_start
FROM (
    SELECT *, unnest([
        if(effective_end < next_start, 'gap', NULL),
        if(effective_end > next_start, 'overlap', NULL),
        if(next_start IS NULL AND effective_end <> TIMESTAMP '2100-12-25 05:30:00', 'not_open', NULL),
        if(is_active <> (next_start IS NULL), 'wrong_flag', NULL)
    ]) AS problem
    FROM (
        SELECT *, lead(effective_start) OVER (PARTITION BY id ORDER BY effective_start) AS next_start
        FROM stored_users
    )
)
WHERE problem IS NOT NULL
