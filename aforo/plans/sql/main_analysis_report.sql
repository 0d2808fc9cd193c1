-- Consumption per period, borough and tier, in report order.
SELECT anio, bimestre, alcaldia, indice_des, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       row_number() OVER (
           ORDER BY anio, bimestre, total_agua DESC NULLS FIRST, alcaldia, indice_des) AS row_no
FROM facts
GROUP BY anio, bimestre, alcaldia, indice_des
