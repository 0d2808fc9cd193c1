-- The runs of dates on which a site had one tier.
WITH votes AS (
    SELECT alcaldia, colonia, latitud, longitud, fecha, indice_des, count(*) AS votes
    FROM facts WHERE latitud IS NOT NULL AND longitud IS NOT NULL GROUP BY ALL
), dated AS (
    SELECT * EXCLUDE (indice_des, votes), first(indice_des ORDER BY votes DESC, indice_des) AS tier
    FROM votes GROUP BY ALL
), changes AS (
    SELECT * FROM dated
    QUALIFY tier IS DISTINCT FROM
        lag(tier) OVER (PARTITION BY alcaldia, colonia, latitud, longitud ORDER BY fecha)
)
SELECT alcaldia, colonia, latitud, longitud, (row_number() OVER site)::INT AS version_no,
       tier AS indice_des, fecha AS valid_from, lead(fecha) OVER site AS valid_to
FROM changes
WINDOW site AS (PARTITION BY alcaldia, colonia, latitud, longitud ORDER BY fecha)
