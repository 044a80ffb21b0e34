-- uses: feed_changes AS staged_changes, feed_uploads AS staged_uploads, dimension_overview
SELECT * FROM dimension_overview
