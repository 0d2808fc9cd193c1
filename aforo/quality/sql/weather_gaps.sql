-- The days without a temperature between two days with one.
SELECT first_day, last_day, (last_day - first_day + 1)::INT AS dias,
       (SELECT count(*) FROM facts WHERE fecha BETWEEN first_day AND last_day) AS consumption_rows
FROM (SELECT fecha + 1 AS first_day, lead(fecha) OVER (ORDER BY fecha) - 1 AS last_day
      FROM daily_weather WHERE temp_maxima IS NOT NULL)
WHERE first_day <= last_day
