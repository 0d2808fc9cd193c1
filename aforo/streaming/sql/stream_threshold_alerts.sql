-- The days and kinds that get an alert. Which reading raises it depends on arrival.
SELECT fecha, 'calor' AS kind FROM daily_weather WHERE temp_maxima >= 28
UNION ALL
SELECT fecha, 'frio' FROM daily_weather WHERE temp_minima <= 10
