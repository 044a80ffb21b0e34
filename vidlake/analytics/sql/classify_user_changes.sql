-- uses: feed_changes AS staged_changes, valid_changes
SELECT staged.seq, staged.load_no, staged.id,
       CASE
           WHEN change.seq IS NULL THEN 'rejected'
           WHEN EXISTS (SELECT 1 FROM stored_users WHERE id = change.id AND effective_start = change.effective_start)
               OR EXISTS (
                   SELECT 1 FROM valid_changes
                   WHERE id = change.id AND effective_start = change.effective_start
                     AND (load_no < change.load_no OR load_no = change.load_no AND seq > change.seq)
               ) THEN 'duplicate'
           ELSE (
               SELECT CASE
                   WHEN count(*) = 0 THEN 'new_user'
                   WHEN max(known.effective_start) > change.effective_start THEN 'late'
                   ELSE 'in_order'
               END
               FROM (
                   SELECT effective_start FROM stored_users WHERE id = change.id
                   UNION ALL
                   SELECT effective_start FROM valid_changes WHERE id = change.id AND load_no < change.load_no
               ) AS known
           )
       END AS outcome
FROM user_changes AS staged
LEFT JOIN valid_changes AS change ON change.seq = staged.seq
