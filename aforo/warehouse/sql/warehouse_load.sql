-- The control totals of a warehouse loaded from the CSV files.
WITH records AS (
    SELECT *, fecha_referencia IS NOT NULL AND alcaldia || colonia || indice_des IS NOT NULL AS kept
    FROM csv_load_consumption
), readings AS (
    SELECT fecha_hora::DATE AS fecha, lluvia FROM csv_load_weather WHERE fecha_hora IS NOT NULL
)
SELECT 'dim_tiempo' AS tabla, count(DISTINCT fecha) AS registros, NULL AS control_sum
FROM (SELECT fecha FROM readings UNION ALL SELECT fecha_referencia FROM records)
UNION ALL
SELECT 'dim_ubicacion', count(DISTINCT (alcaldia, colonia)), NULL
FROM records WHERE alcaldia || colonia IS NOT NULL
UNION ALL
SELECT 'dim_indice_des', count(DISTINCT indice_des), NULL FROM records
UNION ALL
SELECT 'fact_consumo_agua', count(*), sum(consumo_total) FROM records WHERE kept
UNION ALL
SELECT 'fact_clima', count(DISTINCT fecha), sum(lluvia) FROM readings
