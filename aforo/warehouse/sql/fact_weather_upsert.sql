-- The delivered days, and the stored days that they do not replace.
WITH stored_days AS (
    SELECT fecha, temp_maxima, temp_minima, temp_promedio, humedad_promedio, lluvia_total
    FROM old_fact_clima JOIN old_dim_tiempo USING (id_tiempo)
    WHERE fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fecha ORDER BY id_fact_clima) = 1
)
SELECT fecha, if(fecha IN (SELECT fecha FROM stored_days), 'updated', 'inserted') AS action,
       * EXCLUDE (fecha)
FROM fact_weather_daily
UNION ALL BY NAME
SELECT 'kept' AS action, * FROM stored_days ANTI JOIN fact_weather_daily USING (fecha)
