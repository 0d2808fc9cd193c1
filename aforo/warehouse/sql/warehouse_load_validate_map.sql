-- Each expected borough with its facts and its first shape, after a load of the CSV files.
WITH per_period AS (
    SELECT alcaldia, count(*) AS records, round(sum(consumo_total), 2) AS water,
           round(trunc(sum(consumo_prom) * 1000)::HUGEINT // count(consumo_prom) * 0.001, 2) AS mean
    FROM csv_load_consumption
    WHERE fecha_referencia IS NOT NULL AND alcaldia || colonia || indice_des IS NOT NULL
    GROUP BY alcaldia, year(fecha_referencia), (month(fecha_referencia) + 1) // 2
), boroughs AS (
    SELECT translate(lower(alcaldia), 'áéíóúü', 'aeiouu') AS folded, sum(records) AS records,
           trim(regexp_replace(lower(strip_accents(alcaldia)), '[^a-z0-9]+', ' ', 'g')) AS name_key,
           sum(water) AS total_agua,
           round(trunc(sum(mean) * 1000)::HUGEINT // count(mean) * 0.001, 2) AS consumo_promedio,
           row_number() OVER (ORDER BY sum(water) DESC NULLS FIRST, alcaldia) AS ranking,
           nullif(sum(water), 0)::DOUBLE
               / nullif(greatest(max(sum(water)) OVER (), 0), 0)::DOUBLE AS ratio
    FROM per_period GROUP BY alcaldia
), shown AS (
    SELECT * FROM boroughs QUALIFY ranking = max(ranking) OVER (PARTITION BY name_key)
), shapes AS (
    SELECT * FROM keyed_features LEFT JOIN shown USING (name_key)
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY file_name, feature_no) = 1
)
SELECT alcaldia, coalesce(counted, 0)::BIGINT AS registros, counted IS NOT NULL AS covered,
       file_name, feature_no, ranking IS NOT NULL AS has_data,
       total_agua, consumo_promedio, ranking,
       (ratio >= 0.2)::INT + (ratio >= 0.4)::INT + (ratio >= 0.6)::INT + (ratio >= 0.8)::INT AS band
FROM alcaldias_mapa
LEFT JOIN (SELECT folded AS spelling, sum(records) AS counted FROM boroughs GROUP BY ALL)
       ON spelling = translate(lower(alcaldia), 'áéíóúü', 'aeiouu')
LEFT JOIN shapes
       ON name_key = trim(regexp_replace(lower(strip_accents(alcaldia)), '[^a-z0-9]+', ' ', 'g'))
