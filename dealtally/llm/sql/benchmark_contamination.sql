-- Per document, the words that lie in ten-word windows of benchmark items, and those items.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS passage
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(words) - width + 1)) AS first_word, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS passage
    FROM (
        SELECT id, words, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
        FROM texts
        WHERE NOT is_item
    )
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
        unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT
    texts.id AS doc_id,
    len(any_value(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = texts.id
WHERE NOT is_item
GROUP BY texts.id
