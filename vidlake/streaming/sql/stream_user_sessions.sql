-- uses: user_sessions
SELECT * FROM user_sessions
