-- Runs of three or more hot days.
SELECT min(fecha) AS first_day, max(fecha) AS last_day, count(*)::INT AS dias,
       max(temp_maxima) AS peak_temp, first(fecha ORDER BY temp_maxima DESC, fecha) AS peak_day
FROM (SELECT *, fecha - (row_number() OVER (ORDER BY fecha))::INT AS run
      FROM daily_weather WHERE temp_maxima >= 28)
GROUP BY run
HAVING count(*) >= 3
