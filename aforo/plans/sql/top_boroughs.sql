-- The ten largest boroughs over all time.
SELECT alcaldia, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       count(*) AS registros,
       row_number() OVER (ORDER BY total_agua DESC NULLS FIRST, alcaldia) AS row_no
FROM facts
GROUP BY alcaldia
QUALIFY row_no <= 10
