-- uses: clean_events, profiles
SELECT grouping(country, subscription, event)::INTEGER AS rolled_up, country, subscription, event,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM clean_events
LEFT JOIN profiles USING (user_id)
GROUP BY CUBE (country, subscription, event)
HAVING count(*) > 0
