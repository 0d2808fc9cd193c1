-- The period summary of a warehouse loaded from the CSV files.
WITH by_day AS (
    SELECT fecha_hora::DATE AS fecha, sum(lluvia) AS rain,
           if(max(temperatura) >= 28, 1, NULL) AS hot, if(min(temperatura) <= 10, 1, NULL) AS cold,
           round((sum(temperatura) * 100000000000)::HUGEINT
                 // count(temperatura) * 0.00000000001, 10)::DECIMAL(28, 10) AS warmth
    FROM csv_load_weather GROUP BY ALL
), by_period AS (
    SELECT year(fecha)::INT AS anio, ((month(fecha) + 1) // 2)::INT AS bimestre,
           round(trunc(sum(warmth) * 1000)::HUGEINT // count(warmth) * 0.001, 2) AS temp_promedio,
           count(hot) AS dias_ola_calor, count(cold) AS dias_frio,
           round(sum(rain), 2) AS total_lluvia
    FROM by_day GROUP BY ALL
)
SELECT by_period.anio, by_period.bimestre, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       temp_promedio, dias_ola_calor, dias_frio, total_lluvia
FROM csv_load_consumption
JOIN by_period ON by_period.anio = year(fecha_referencia)
              AND by_period.bimestre = (month(fecha_referencia) + 1) // 2
WHERE alcaldia || colonia || indice_des IS NOT NULL
GROUP BY ALL
