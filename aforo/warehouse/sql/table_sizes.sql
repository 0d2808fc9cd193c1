-- The rows of each warehouse table after a full load, and the sums of its facts.
SELECT (SELECT count(*) FROM dim_time) AS dates,
       (SELECT count(*) FROM dim_location) AS locations,
       (SELECT count(*) FROM dim_tier) AS tiers,
       (SELECT count(*) FROM facts) AS consumption_rows,
       (SELECT count(*) FROM daily_weather) AS weather_rows,
       (SELECT sum(consumo_total) FROM facts) AS water,
       (SELECT sum(lluvia_total) FROM daily_weather) AS rain
