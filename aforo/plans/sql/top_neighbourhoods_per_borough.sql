-- The five largest neighbourhoods of each borough and period.
SELECT anio, bimestre, alcaldia,
       (row_number() OVER (borough ORDER BY total_agua DESC, colonia))::INT AS ranking,
       colonia, total_agua, total_agua / nullif(sum(total_agua) OVER borough, 0) AS share
FROM neighbourhood_water
WHERE total_agua IS NOT NULL
WINDOW borough AS (PARTITION BY anio, bimestre, alcaldia)
QUALIFY ranking <= 5
