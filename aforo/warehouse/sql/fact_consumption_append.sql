-- The stored facts and the delivered ones, without the new ids.
SELECT id_fact AS old_id, place.id_ubicacion AS old_location_id,
       fecha, alcaldia, colonia, indice_des, consumo_total, consumo_prom
FROM old_fact_consumo
LEFT JOIN old_dim_tiempo USING (id_tiempo)
LEFT JOIN old_dim_ubicacion AS place USING (id_ubicacion)
LEFT JOIN old_dim_indice_des USING (id_indice_des)
UNION ALL
SELECT NULL, smallest_id, fecha, alcaldia, colonia, indice_des, consumo_total, consumo_prom
FROM facts
LEFT JOIN (SELECT alcaldia, colonia, min(id_ubicacion) AS smallest_id
           FROM old_dim_ubicacion GROUP BY ALL) USING (alcaldia, colonia)
