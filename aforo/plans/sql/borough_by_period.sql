-- Consumption per period and borough.
SELECT anio, bimestre, alcaldia, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       count(*) AS registros
FROM facts
GROUP BY ALL
