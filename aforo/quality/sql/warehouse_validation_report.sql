-- The findings of the checks that follow a load.
SELECT 'row_count' AS check_name, item, NULL::VARCHAR AS subitem, n
FROM (VALUES ('old_dim_tiempo', (SELECT count(*) FROM old_dim_tiempo)),
             ('old_dim_ubicacion', (SELECT count(*) FROM old_dim_ubicacion)),
             ('old_dim_indice_des', (SELECT count(*) FROM old_dim_indice_des)),
             ('old_fact_consumo', (SELECT count(*) FROM old_fact_consumo)),
             ('old_fact_clima', (SELECT count(*) FROM old_fact_clima))) AS sizes(item, n)
UNION ALL
SELECT 'distinct_dates', NULL, NULL, count(DISTINCT fecha) FROM old_dim_tiempo
UNION ALL
SELECT 'orphans', NULL, NULL, count(*)
FROM old_fact_consumo
WHERE (id_tiempo IN (SELECT id_tiempo FROM old_dim_tiempo)
       AND id_ubicacion IN (SELECT id_ubicacion FROM old_dim_ubicacion)
       AND id_indice_des IN (SELECT id_indice_des FROM old_dim_indice_des)) IS NOT TRUE
UNION ALL
SELECT 'duplicate_date', fecha::VARCHAR, NULL, count(*) AS n
FROM old_dim_tiempo GROUP BY ALL HAVING n > 1
UNION ALL
SELECT 'duplicate_location', alcaldia, colonia, count(*) AS n
FROM old_dim_ubicacion GROUP BY ALL HAVING n > 1
UNION ALL
SELECT 'uncovered_borough', alcaldia, NULL, NULL
FROM alcaldias_mapa
WHERE translate(lower(alcaldia), 'áéíóúü', 'aeiouu') NOT IN (
    SELECT translate(lower(alcaldia), 'áéíóúü', 'aeiouu')
    FROM old_fact_consumo
    JOIN old_dim_tiempo USING (id_tiempo)
    JOIN old_dim_ubicacion USING (id_ubicacion)
    WHERE alcaldia IS NOT NULL)
