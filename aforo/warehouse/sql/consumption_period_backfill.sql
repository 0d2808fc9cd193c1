-- Each period once; the second run wrote the last two years.
SELECT anio, bimestre, count(*) AS registros, sum(consumo_total) AS consumo_total,
       if(anio >= max(anio) OVER () - 1, 2, 1) AS written_by
FROM facts
GROUP BY anio, bimestre
