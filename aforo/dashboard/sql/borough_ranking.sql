-- The boroughs of each filter, rolled up from rounded periods and ranked.
SELECT filtro, alcaldia, sum(total_agua) AS total_agua,
       round(trunc(sum(consumo_promedio) * 1000)::HUGEINT // count(consumo_promedio) * 0.001, 2)
           AS consumo_promedio,
       sum(registros)::BIGINT AS registros,
       row_number() OVER (
           PARTITION BY filtro ORDER BY sum(total_agua) DESC NULLS FIRST, alcaldia) AS ranking
FROM (SELECT unnest([0, bimestre]) AS filtro, * FROM borough_by_period)
GROUP BY filtro, alcaldia
