-- The words of each document that lie in ten consecutive words of an item, or in a whole short one.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT row_id, id, is_item, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.row_id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS word_no
    FROM runs AS doc JOIN runs AS item USING (run)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT row_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
WHERE NOT is_item
