WITH vectors AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scored AS (
    SELECT
        q.vec_id AS query_id,
        q.vector,
        c.vec_id,
        CAST(coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0) AS BIGINT) AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id, vector ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
