-- Water beside weather for each period that has both.
SELECT anio, bimestre, round(sum(consumo_total), 2) AS total_agua,
       round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
           AS consumo_promedio,
       temperature AS temp_promedio, dias_ola_calor, dias_frio, round(rain, 2) AS total_lluvia
FROM facts JOIN period_weather USING (anio, bimestre)
GROUP BY ALL
