-- What the example query gives on the old warehouse, stated without the views.
WITH dated AS (
    SELECT * FROM old_fact_consumo JOIN old_dim_tiempo USING (id_tiempo)
), city AS (
    SELECT anio, bimestre, round(sum(consumo_total), 2) AS water FROM dated GROUP BY ALL
), station AS (
    SELECT anio, bimestre,
           round(trunc(sum(temp_promedio) * 1000)::HUGEINT // count(temp_promedio) * 0.001, 2)
               AS warmth
    FROM old_fact_clima JOIN old_dim_tiempo USING (id_tiempo) GROUP BY ALL
)
SELECT anio, bimestre, alcaldia, round(sum(consumo_total), 2) AS total_agua,
       warmth AS temp_promedio, total_agua / nullif(water, 0) AS share_of_city
FROM dated
JOIN old_dim_ubicacion USING (id_ubicacion)
JOIN city USING (anio, bimestre)
JOIN station USING (anio, bimestre)
GROUP BY anio, bimestre, alcaldia, warmth, water
