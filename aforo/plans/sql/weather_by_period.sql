-- The weather of each period, in time order.
SELECT anio, bimestre, temperature AS temp_promedio, round(highest, 2) AS temp_maxima_periodo,
       round(lowest, 2) AS temp_minima_periodo, round(rain, 2) AS lluvia_total,
       row_number() OVER (ORDER BY anio, bimestre) AS row_no
FROM period_weather
