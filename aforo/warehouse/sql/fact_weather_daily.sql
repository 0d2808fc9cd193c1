-- The weather fact without its ids.
SELECT * EXCLUDE (lecturas)
FROM daily_weather
