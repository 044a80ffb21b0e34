-- uses: accepted_changes AS staged_changes, accepted_uploads AS staged_uploads, dimension_overview
SELECT * FROM dimension_overview
