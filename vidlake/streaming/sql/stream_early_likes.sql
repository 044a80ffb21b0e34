-- uses: early_likes
SELECT * FROM early_likes
