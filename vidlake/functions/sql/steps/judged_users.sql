-- uses: user_rows
SELECT *,
       coalesce(fname <> '', false) AS fname_ok,
       coalesce(lname <> '', false) AS lname_ok,
       coalesce(country IN ($iso_codes, 'UK'), false) AS country_ok,
       coalesce(subscription IN ('0', '1'), false) AS subscription_ok,
       coalesce(regexp_full_match(email, '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b'), false) AS is_address,
       coalesce(regexp_matches(email, '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b'), false) AS has_address,
       fname_ok AND lname_ok AND country_ok AND subscription_ok AND is_address AS passes_strict,
       fname_ok AND lname_ok AND country_ok AND subscription_ok AND has_address AS passes_search
FROM user_rows
