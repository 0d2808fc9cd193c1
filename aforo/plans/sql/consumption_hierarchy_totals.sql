-- Consumption at every level of time and place.
SELECT ['period', 'year', 'all'][1 + grouping(anio) + grouping(bimestre)] AS time_level,
       ['neighbourhood', 'borough', 'city'][1 + grouping(alcaldia) + grouping(colonia)]
           AS place_level,
       anio, bimestre, alcaldia, colonia, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       count(*) AS registros
FROM facts
GROUP BY ROLLUP (anio, bimestre), ROLLUP (alcaldia, colonia)
HAVING count(*) > 0
