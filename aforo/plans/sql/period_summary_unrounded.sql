-- The period summary with exact totals.
SELECT anio, bimestre, sum(consumo_total) AS total_agua,
       temperature AS temp_promedio, dias_ola_calor, dias_frio, rain AS total_lluvia
FROM facts JOIN period_weather USING (anio, bimestre)
GROUP BY ALL
