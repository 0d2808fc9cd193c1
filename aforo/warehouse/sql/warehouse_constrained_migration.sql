-- The outcome of every row of the old warehouse, and the ids that the kept ones live on under.
WITH members AS (
    SELECT 'old_dim_tiempo' AS table_name, id_tiempo AS row_id, [fecha::TEXT] AS natural_key,
           CASE WHEN fecha IS NULL OR anio IS NULL OR mes IS NULL OR dia IS NULL
                     OR bimestre IS NULL THEN 'not_null'
                WHEN least(mes, dia, bimestre) < 1 OR mes > 12 OR dia > 31 OR bimestre > 6
                THEN 'range' END AS fault
    FROM old_dim_tiempo
    UNION ALL
    SELECT 'old_dim_ubicacion', id_ubicacion, [alcaldia, colonia],
           CASE WHEN alcaldia || colonia IS NULL THEN 'not_null'
                WHEN greatest(length(alcaldia), length(colonia)) > 255 THEN 'length' END
    FROM old_dim_ubicacion
    UNION ALL
    SELECT 'old_dim_indice_des', id_indice_des, [indice_des],
           CASE WHEN indice_des IS NULL THEN 'not_null'
                WHEN length(indice_des) > 50 THEN 'length' END
    FROM old_dim_indice_des
), heirs AS (
    SELECT table_name, row_id, min(row_id) OVER (PARTITION BY table_name, natural_key) AS heir
    FROM members WHERE fault IS NULL
), resolved AS (
    SELECT 'old_fact_consumo' AS table_name, id_fact AS row_id, id_fact AS claim,
           t.heir AS time_id, u.heir AS place_id, i.heir AS tier_id,
           CASE WHEN id_tiempo IS NULL OR id_ubicacion IS NULL OR id_indice_des IS NULL
                THEN 'not_null'
                WHEN t.heir IS NULL OR u.heir IS NULL OR i.heir IS NULL
                THEN 'foreign_key' END AS fault
    FROM old_fact_consumo
    LEFT JOIN heirs t ON t.table_name = 'old_dim_tiempo' AND t.row_id = id_tiempo
    LEFT JOIN heirs u ON u.table_name = 'old_dim_ubicacion' AND u.row_id = id_ubicacion
    LEFT JOIN heirs i ON i.table_name = 'old_dim_indice_des' AND i.row_id = id_indice_des
    UNION ALL
    SELECT 'old_fact_clima', id_fact_clima, heir, heir, NULL, NULL,
           CASE WHEN id_tiempo IS NULL THEN 'not_null' WHEN heir IS NULL THEN 'foreign_key' END
    FROM old_fact_clima
    LEFT JOIN heirs t ON t.table_name = 'old_dim_tiempo' AND t.row_id = id_tiempo
), judged AS (
    SELECT table_name, row_id, coalesce(fault, if(heir = row_id, 'loaded', 'merged')) AS outcome,
           if(table_name = 'old_dim_tiempo', heir, NULL) AS time_id,
           if(table_name = 'old_dim_ubicacion', heir, NULL) AS place_id,
           if(table_name = 'old_dim_indice_des', heir, NULL) AS tier_id
    FROM members LEFT JOIN heirs USING (table_name, row_id)
    UNION ALL
    SELECT table_name, row_id,
           coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'unique')),
           time_id, place_id, tier_id
    FROM resolved
    WINDOW rivals AS (PARTITION BY table_name, fault, claim ORDER BY row_id)
)
SELECT table_name, row_id, outcome, count(*) AS registros,
       min(time_id) FILTER (outcome IN ('loaded', 'merged')) AS id_tiempo,
       min(place_id) FILTER (outcome IN ('loaded', 'merged')) AS id_ubicacion,
       min(tier_id) FILTER (outcome IN ('loaded', 'merged')) AS id_indice_des
FROM judged
GROUP BY table_name, row_id, outcome
