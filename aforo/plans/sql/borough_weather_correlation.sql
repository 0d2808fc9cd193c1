-- How the totals of each borough and tier move with the weather.
SELECT alcaldia, indice_des, count(*) AS bimestres,
       nullif(corr(total_agua, temperature), 'NaN') AS r_temperatura,
       nullif(corr(total_agua, round(rain, 2)), 'NaN') AS r_lluvia,
       nullif(corr(total_agua, humidity), 'NaN') AS r_humedad
FROM main_analysis_report JOIN period_weather USING (anio, bimestre)
GROUP BY ALL
