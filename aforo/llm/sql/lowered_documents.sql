-- Every text with A-Z, and nothing else, in lower case. Null is empty.
SELECT doc_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS text
FROM documents
