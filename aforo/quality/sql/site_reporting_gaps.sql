-- The periods between each report of a site and its next one.
WITH reports AS (
    SELECT DISTINCT alcaldia, colonia, latitud, longitud,
           anio * 6 + bimestre AS step, anio || ' B' || bimestre AS label
    FROM facts
)
SELECT alcaldia, colonia, latitud, longitud, earlier.label AS last_seen,
       arg_min(later.label, later.step) AS back_in, min(later.step - earlier.step) - 1 AS missed
FROM reports AS earlier JOIN reports AS later USING (alcaldia, colonia, latitud, longitud)
WHERE later.step > earlier.step
GROUP BY ALL
HAVING missed > 0
