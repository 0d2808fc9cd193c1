-- The mean of each period's daily mean temperatures, with neither rounded.
SELECT year(fecha)::INT AS anio, ((month(fecha) + 1) // 2)::INT AS bimestre, avg(mean) AS x
FROM (SELECT fecha_hora::DATE AS fecha, avg(temperatura) AS mean FROM staging_clima GROUP BY ALL)
GROUP BY ALL
