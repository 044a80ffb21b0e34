-- uses: judged_users
SELECT source, passes_strict, passes_search,
       id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL AND country IS NOT NULL
           AND (email IS NULL OR regexp_matches(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,6}'))
           AND (subscription IS NULL OR subscription_ok) AS passes_warehouse,
       count(*) AS n_rows
FROM judged_users
GROUP BY ALL
