-- The boroughs in Spanish dictionary order.
SELECT alcaldia, row_number() OVER (ORDER BY alcaldia COLLATE es, encode(alcaldia)) AS row_no
FROM (SELECT DISTINCT alcaldia FROM facts)
