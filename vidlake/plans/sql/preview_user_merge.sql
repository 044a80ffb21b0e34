-- uses: build_dim_users
SELECT if(user_key IN (SELECT user_key FROM stored_users), 'update', 'insert') AS action, *
FROM (SELECT * FROM build_dim_users EXCEPT SELECT * FROM stored_users)
