-- The places where the words of a license phrase stand in a row.
WITH places AS (
    SELECT doc_id, start - 1 AS place,
           CASE WHEN words[start:start + 1] = ['cc', 'by'] THEN 'cc-by'
                WHEN words[start:start + 2] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN words[start:start + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
           END AS label
    FROM document_words, unnest(range(1, len(words))) AS t(start)
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN places USING (doc_id)
GROUP BY doc_id
