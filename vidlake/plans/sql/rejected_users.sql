-- uses: judged_users
SELECT source, seq, id, concat_ws(
    ',',
    if(country_ok, NULL, 'country'),
    if(is_address, NULL, 'email'),
    if(fname_ok, NULL, 'fname'),
    if(lname_ok, NULL, 'lname'),
    if(subscription_ok, NULL, 'subscription')
) AS failed_rules
FROM judged_users
WHERE NOT passes_strict
