-- Every spelling with its two keys.
SELECT column_name, name, translate(lower(name), 'áéíóúü', 'aeiouu') AS folded,
       trim(regexp_replace(lower(strip_accents(coalesce(name, ''))), '[^a-z0-9]+', ' ', 'g'))
           AS normalized,
       count(*) AS registros
FROM (SELECT unnest(['alcaldia', 'colonia']) AS column_name, unnest([alcaldia, colonia]) AS name
      FROM staging_consumo)
GROUP BY ALL
