-- The ids that facts hold and dimensions lack.
SELECT *, count(*) AS violations
FROM (
    SELECT 'old_fact_consumo', 'id_tiempo', id_tiempo
    FROM old_fact_consumo ANTI JOIN old_dim_tiempo USING (id_tiempo)
    UNION ALL
    SELECT 'old_fact_consumo', 'id_ubicacion', id_ubicacion
    FROM old_fact_consumo ANTI JOIN old_dim_ubicacion USING (id_ubicacion)
    UNION ALL
    SELECT 'old_fact_consumo', 'id_indice_des', id_indice_des
    FROM old_fact_consumo ANTI JOIN old_dim_indice_des USING (id_indice_des)
    UNION ALL
    SELECT 'old_fact_clima', 'id_tiempo', id_tiempo
    FROM old_fact_clima ANTI JOIN old_dim_tiempo USING (id_tiempo)
) AS unresolved(table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
