WITH states AS (
    SELECT id, "timestamp", subscription
    FROM user_changes
    WHERE id IS NOT NULL AND subscription IN ('0', '1')
      AND "timestamp" >= 0 AND "timestamp" < epoch(TIMESTAMP '2100-01-01')
    QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY load_no, seq DESC) = 1
)
SELECT id, make_timestamp(min("timestamp") * 1000000) AS started_at, make_timestamp(next_stop * 1000000) AS ended_at,
       next_stop - min("timestamp") AS seconds
FROM (
    SELECT *, min(if(subscription = '0', "timestamp", NULL)) OVER (PARTITION BY id ORDER BY "timestamp" DESC)
              AS next_stop
    FROM states
)
WHERE subscription = '1'
GROUP BY id, next_stop
