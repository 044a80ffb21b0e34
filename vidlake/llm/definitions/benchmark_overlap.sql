WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
),
tokens AS (
    SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS first_word
    FROM texts
),
stretches AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM tokens
),
runs AS MATERIALIZED (
    SELECT row_no, is_item, id, width, first_word, array_to_string(ahead[1:width], ' ') AS run
    FROM stretches
    JOIN widths ON width <= len(ahead) AND (NOT is_item OR width = least(n_words, 13))
),
hits AS (
    SELECT d.row_no, CAST(i.id AS VARCHAR) AS item_id, unnest(range(d.first_word, d.first_word + d.width)) AS word_no
    FROM runs d
    JOIN runs i USING (run)
    WHERE i.is_item AND NOT d.is_item
),
found AS (
    SELECT
        row_no,
        count(DISTINCT word_no) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY row_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts
LEFT JOIN found USING (row_no)
WHERE NOT is_item
