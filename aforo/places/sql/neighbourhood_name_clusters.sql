-- The spellings that chains of links connect, found by comparing all pairs.
WITH RECURSIVE spelled AS (
    SELECT alcaldia, colonia, count(*) AS registros,
           trim(regexp_replace(lower(strip_accents(colonia)), '[^a-z0-9]+', ' ', 'g')) AS name_key
    FROM staging_consumo WHERE alcaldia || colonia IS NOT NULL GROUP BY ALL
), links AS (
    SELECT alcaldia, a.colonia AS one, b.colonia AS other
    FROM spelled AS a JOIN spelled AS b USING (alcaldia)
    WHERE a.name_key = b.name_key
       OR least(length(a.name_key), length(b.name_key)) >= 6
          AND levenshtein(a.name_key, b.name_key) = 1
), chains AS (
    SELECT * FROM links
    UNION
    SELECT chains.alcaldia, chains.one, links.other
    FROM chains JOIN links ON links.alcaldia = chains.alcaldia AND links.one = chains.other
)
SELECT a.alcaldia, a.colonia, a.registros,
       first(b.colonia ORDER BY b.registros DESC, b.colonia) AS canonical, count(*) AS spellings
FROM chains
JOIN spelled AS a ON a.alcaldia = chains.alcaldia AND a.colonia = one
JOIN spelled AS b ON b.alcaldia = chains.alcaldia AND b.colonia = other
GROUP BY a.alcaldia, a.colonia, a.registros
