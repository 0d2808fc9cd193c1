-- The period summary of the old warehouse, and after the feeds have replaced their part of it.
WITH calendar AS (
    SELECT fecha, anio, bimestre FROM old_dim_tiempo
    QUALIFY id_tiempo = min(id_tiempo) OVER (PARTITION BY fecha)
    UNION ALL
    SELECT fecha, anio, bimestre FROM dim_time ANTI JOIN old_dim_tiempo USING (fecha)
), delivered AS (
    SELECT DISTINCT anio * 6 + bimestre AS period FROM facts
), records AS (
    SELECT unnest(if(period IS NULL, [0, 1, 2], [0])) AS stage, anio, bimestre,
           consumo_total, consumo_prom
    FROM old_fact_consumo JOIN old_dim_tiempo USING (id_tiempo)
    LEFT JOIN delivered ON period = year(fecha) * 6 + (month(fecha) + 1) // 2
    UNION ALL
    SELECT unnest([1, 2]), calendar.anio, calendar.bimestre, consumo_total, consumo_prom
    FROM facts JOIN calendar USING (fecha)
), days AS (
    SELECT unnest(if(replaced, [0], [0, 1, 2])) AS stage, anio, bimestre,
           temp_maxima, temp_minima, temp_promedio, lluvia_total
    FROM old_fact_clima JOIN old_dim_tiempo USING (id_tiempo)
    LEFT JOIN (SELECT fecha, true AS replaced FROM daily_weather) USING (fecha)
    UNION ALL
    SELECT unnest([1, 2]), anio, bimestre, temp_maxima, temp_minima, temp_promedio, lluvia_total
    FROM daily_weather JOIN calendar USING (fecha)
), water AS (
    SELECT stage, anio, bimestre, round(sum(consumo_total), 2) AS total_agua,
           round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2)
               AS consumo_promedio
    FROM records GROUP BY ALL
), station AS (
    SELECT stage, anio, bimestre,
           round(trunc(sum(temp_promedio) * 1000)::HUGEINT // count(temp_promedio) * 0.001, 2)
               AS temp_promedio,
           count(*) FILTER (temp_maxima >= 28) AS dias_ola_calor,
           count(*) FILTER (temp_minima <= 10) AS dias_frio,
           round(sum(lluvia_total), 2) AS total_lluvia
    FROM days GROUP BY stage, anio, bimestre
)
SELECT * FROM water JOIN station USING (stage, anio, bimestre)
