-- The nearest named site of each unnamed place, found by measuring to all in reach.
WITH places AS (
    SELECT alcaldia, colonia, latitud, longitud, count(*) AS registros,
           (latitud * 10000000000)::HUGEINT AS y, (longitud * 10000000000)::HUGEINT AS x
    FROM staging_consumo WHERE latitud IS NOT NULL AND longitud IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT * FROM places WHERE alcaldia || colonia IS NULL
), closest AS (
    SELECT gap.y, gap.x, site.alcaldia AS found_alcaldia, site.colonia AS found_colonia,
           (gap.y - site.y) * (gap.y - site.y) + (gap.x - site.x) * (gap.x - site.x) AS squared
    FROM gaps AS gap
    JOIN places AS site ON site.y BETWEEN gap.y - 100000000 AND gap.y + 100000000
    WHERE site.alcaldia || site.colonia IS NOT NULL AND squared <= 10000000000000000
    QUALIFY row_number() OVER (
        PARTITION BY gap.y, gap.x ORDER BY squared, site.alcaldia, site.colonia) = 1
)
SELECT alcaldia, colonia, latitud, longitud, registros, found_alcaldia, found_colonia,
       sqrt(squared) / 1e10 AS distance
FROM gaps LEFT JOIN closest USING (y, x)
