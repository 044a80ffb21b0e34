-- uses: tag_affinity
SELECT * FROM tag_affinity
