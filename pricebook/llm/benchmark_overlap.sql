WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE doc_id IS NULL AND len(words) > 0
), listed AS (
    SELECT doc_id, item_id, size,
           [array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)] AS quotes
    FROM worded JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 10)
), windows AS (
    SELECT doc_id, item_id, size, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS place FROM listed
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.size)) AS word_no
    FROM windows doc JOIN windows item USING (quote) WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
