-- Each surviving location with what it absorbed.
SELECT survivor AS id_ubicacion, alcaldia, colonia,
       count(DISTINCT place.id_ubicacion) - 1 AS removed, count(id_fact) AS registros,
       count(if(place.id_ubicacion != survivor, id_fact, NULL)) AS repointed,
       sum(consumo_total) AS consumo_total
FROM (SELECT *, if(alcaldia || colonia IS NULL, id_ubicacion,
                   min(id_ubicacion) OVER (PARTITION BY alcaldia, colonia)) AS survivor
      FROM old_dim_ubicacion) AS place
LEFT JOIN old_fact_consumo USING (id_ubicacion)
GROUP BY survivor, alcaldia, colonia
