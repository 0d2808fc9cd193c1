-- The keys whose rows differ between a warehouse of the staged feeds and one of the CSV files.
WITH records AS (
    SELECT 'before' AS side, * FROM staging_consumo
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM csv_load_consumption
), readings AS (
    SELECT 'before' AS side, * FROM staging_clima WHERE fecha_hora IS NOT NULL
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM csv_load_weather WHERE fecha_hora IS NOT NULL
), contents AS (
    SELECT side, 'dim_tiempo' AS tabla, fecha
    FROM (SELECT side, fecha_hora::DATE AS fecha FROM readings
          UNION SELECT side, fecha_referencia FROM records)
    WHERE fecha IS NOT NULL
    UNION ALL BY NAME
    SELECT side, 'dim_ubicacion' AS tabla, alcaldia, colonia,
           [round((sum(latitud) * 100000000000)::HUGEINT // count(latitud) * 0.00000000001, 10),
            round((sum(longitud) * 100000000000)::HUGEINT // count(longitud) * 0.00000000001, 10)
           ]::TEXT AS content
    FROM records WHERE alcaldia || colonia IS NOT NULL GROUP BY side, alcaldia, colonia
    UNION ALL BY NAME
    SELECT DISTINCT side, 'dim_indice_des' AS tabla, indice_des
    FROM records WHERE indice_des IS NOT NULL
    UNION ALL BY NAME
    SELECT side, 'fact_consumo_agua' AS tabla, fecha_referencia AS fecha, alcaldia, colonia,
           indice_des, [*COLUMNS('^consumo_')]::TEXT AS content, consumo_total AS amount
    FROM records
    WHERE fecha_referencia IS NOT NULL AND alcaldia || colonia || indice_des IS NOT NULL
    UNION ALL BY NAME
    SELECT side, 'fact_clima' AS tabla, fecha_hora::DATE AS fecha, sum(lluvia) AS amount,
           [max(temperatura), min(temperatura), sum(lluvia),
            round((sum(temperatura) * 100000000000)::HUGEINT
                  // count(temperatura) * 0.00000000001, 10),
            round((sum(humedad_relativa) * 100000000000)::HUGEINT
                  // count(humedad_relativa) * 0.00000000001, 10)]::TEXT AS content
    FROM readings GROUP BY side, fecha
), compared AS (
    SELECT tabla, fecha, alcaldia, colonia, indice_des,
           count(*) FILTER (side = 'before') AS rows_before,
           count(*) FILTER (side = 'after') AS rows_after,
           sum(amount) FILTER (side = 'before') AS amount_before,
           sum(amount) FILTER (side = 'after') AS amount_after
    FROM contents
    GROUP BY tabla, fecha, alcaldia, colonia, indice_des
    HAVING list(content ORDER BY content) FILTER (side = 'before')
           IS DISTINCT FROM list(content ORDER BY content) FILTER (side = 'after')
)
SELECT tabla, fecha, alcaldia, colonia, indice_des,
       CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END
           AS change,
       rows_before, rows_after, amount_before, amount_after
FROM compared
