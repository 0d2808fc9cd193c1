-- Each document's 4-word shingles, and the smallest id that links of 85 % or more reach.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents
), shingled AS (
    SELECT DISTINCT doc_id, words[start:start + 3] AS shingle
    FROM worded, unnest(range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)) AS t(start)
), sized AS (
    SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingled USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
    FROM shingled AS one JOIN shingled AS other USING (shingle) GROUP BY ALL
), linked AS (
    SELECT a, b
    FROM shared JOIN sized AS one ON one.doc_id = a JOIN sized AS other ON other.doc_id = b
    WHERE 100 * overlap >= 85 * (one.size + other.size - overlap)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT doc_id, b FROM reachable JOIN linked ON a = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sized JOIN reachable USING (doc_id)
GROUP BY ALL
