-- Recorded, hot and cold days per period.
SELECT anio, bimestre, dias, dias_ola_calor, dias_frio
FROM period_weather
