-- The location dimension without its ids.
SELECT alcaldia, colonia,
       round((sum(latitud) * 100000000000)::HUGEINT
             // count(latitud) * 0.00000000001, 10)::DECIMAL(28, 10) AS latitud,
       round((sum(longitud) * 100000000000)::HUGEINT
             // count(longitud) * 0.00000000001, 10)::DECIMAL(28, 10) AS longitud
FROM staging_consumo
WHERE alcaldia || colonia IS NOT NULL
GROUP BY ALL
