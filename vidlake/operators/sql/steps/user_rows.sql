SELECT *, 'snapshot' AS source FROM site_users
UNION ALL
SELECT *, 'update' FROM user_updates
