-- The tiers of each filter, rolled up from rounded periods and numbered.
SELECT filtro, indice_des, sum(total_agua) AS total_agua,
       round(trunc(sum(consumo_promedio) * 1000)::HUGEINT // count(consumo_promedio) * 0.001, 2)
           AS consumo_promedio,
       row_number() OVER (
           PARTITION BY filtro ORDER BY sum(total_agua) DESC NULLS FIRST, indice_des) AS row_no
FROM (SELECT unnest([0, bimestre]) AS filtro, * FROM tier_by_period)
GROUP BY filtro, indice_des
