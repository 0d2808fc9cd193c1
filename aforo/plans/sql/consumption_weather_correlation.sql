-- How period totals move with temperature and rain.
SELECT nullif(corr(total_agua, temp_promedio), 'NaN') AS correlacion_consumo_temperatura,
       nullif(corr(total_agua, total_lluvia), 'NaN') AS correlacion_consumo_lluvia
FROM period_summary
