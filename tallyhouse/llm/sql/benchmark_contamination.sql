WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id, text FROM benchmark)
), wanted AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[place:place + 9], ' ')
                   FOR place IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[place + 1:place + width], ' ')
                   FOR place IN range(len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM wanted) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN wanted USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
