-- The headline figures of each filter.
SELECT filtro, sum(total_agua) AS consumo_total,
       round(trunc(sum(consumo_promedio) * 1000)::HUGEINT // count(consumo_promedio) * 0.001, 2)
           AS consumo_promedio,
       count(anio) AS bimestres,
       nullif(corr(total_agua, temp_promedio), 'NaN') AS correlacion_consumo_temperatura,
       nullif(corr(total_agua, total_lluvia), 'NaN') AS correlacion_consumo_lluvia
FROM (SELECT range::INT AS filtro FROM range(8)) LEFT JOIN period_series USING (filtro)
GROUP BY filtro
