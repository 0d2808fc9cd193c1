-- The line of each neighbourhood's use on the temperature.
SELECT alcaldia, colonia, count(*) AS bimestres,
       if(max(x) - min(x) > 1e-10, regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(slope IS NOT NULL AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r2
FROM (SELECT alcaldia, colonia, anio, bimestre, x, avg(consumo_prom) AS y
      FROM facts JOIN period_temperatures USING (anio, bimestre) GROUP BY ALL)
WHERE x + y IS NOT NULL
GROUP BY alcaldia, colonia
HAVING count(*) >= 6
