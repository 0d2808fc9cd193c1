-- Once the feed is used up, the stored days are those of a batch load.
SELECT *
FROM daily_weather
