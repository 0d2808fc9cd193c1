-- The words of each document inside a window of ten words of a benchmark item, and those items.
WITH items AS (
    SELECT item_id::VARCHAR AS item,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), wanted AS (
    SELECT item, width, words[start:start + width - 1] AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS t(start)
), offered AS (
    SELECT doc_id, start, words[start:start + width - 1] AS passage
    FROM document_words, (SELECT DISTINCT width FROM items),
         unnest(range(1, len(words) - width + 2)) AS t(start)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM offered JOIN wanted USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
