-- The tier dimension without its ids.
SELECT indice_des
FROM staging_consumo
GROUP BY ALL
HAVING count(indice_des) > 0
