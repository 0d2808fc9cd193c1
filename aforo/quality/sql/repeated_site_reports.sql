-- The sites with several facts in one period.
SELECT alcaldia, colonia, latitud, longitud, anio, bimestre, count(*) AS registros,
       count(DISTINCT measures) AS versions, sum(consumo_total) - max(consumo_total) AS excess
FROM (SELECT *, [*COLUMNS('^consumo_')] AS measures FROM facts)
WHERE latitud IS NOT NULL AND longitud IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
