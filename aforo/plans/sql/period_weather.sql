-- The days of each period, every day weighing the same.
SELECT year(fecha)::INT AS anio, ((month(fecha) + 1) // 2)::INT AS bimestre, count(*) AS dias,
       count(if(temp_maxima >= 28, 1, NULL)) AS dias_ola_calor,
       count(if(temp_minima <= 10, 1, NULL)) AS dias_frio,
       round(trunc(sum(temp_promedio) * 1000)::HUGEINT // count(temp_promedio) * 0.001, 2)
           AS temperature,
       round(trunc(sum(humedad_promedio) * 1000)::HUGEINT // count(humedad_promedio) * 0.001, 2)
           AS humidity,
       max(temp_maxima) AS highest, min(temp_minima) AS lowest, sum(lluvia_total) AS rain
FROM daily_weather
GROUP BY ALL
