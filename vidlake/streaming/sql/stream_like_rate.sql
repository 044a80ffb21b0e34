-- uses: like_rate
SELECT * FROM like_rate
