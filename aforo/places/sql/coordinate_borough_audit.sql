-- The containing shapes, found by testing every point against every edge.
WITH points AS (
    SELECT alcaldia, longitud::DOUBLE AS x, latitud::DOUBLE AS y, count(*) AS records,
           trim(regexp_replace(lower(strip_accents(alcaldia)), '[^a-z0-9]+', ' ', 'g'))
               AS stated
    FROM staging_consumo WHERE latitud IS NOT NULL AND longitud IS NOT NULL GROUP BY ALL
), edges AS (
    SELECT file_name, feature_no, nombre, name_key, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT *, unnest(rings) AS ring FROM keyed_features)
), inside AS (
    SELECT x, y, file_name, feature_no, nombre, name_key
    FROM (SELECT DISTINCT x, y FROM points)
    JOIN edges ON (a[2] > y) != (b[2] > y) AND x < a[1] + (y - a[2]) * (b[1] - a[1]) / (b[2] - a[2])
    GROUP BY x, y, file_name, feature_no, nombre, name_key
    HAVING count(*) & 1 = 1
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY file_name, feature_no) = 1
)
SELECT alcaldia, file_name, feature_no, nombre,
       (stated != '' AND stated = name_key) IS TRUE AS agrees, sum(records)::BIGINT AS registros
FROM points LEFT JOIN inside USING (x, y)
GROUP BY ALL
