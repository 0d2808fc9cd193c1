-- All tiers over all time, largest first.
SELECT indice_des, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       count(*) AS registros,
       row_number() OVER (ORDER BY total_agua DESC NULLS FIRST, indice_des) AS row_no
FROM facts
GROUP BY indice_des
