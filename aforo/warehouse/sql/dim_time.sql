-- The time dimension without its ids.
SELECT fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
       ((mes + 1) // 2)::INT AS bimestre
FROM (SELECT fecha FROM daily_weather UNION SELECT fecha_referencia FROM staging_consumo)
WHERE fecha IS NOT NULL
