-- The stored facts whose ids all resolve, with every attribute.
SELECT id_fact, fecha, anio, mes, dia, bimestre, alcaldia, colonia,
       latitud::DOUBLE AS latitud, longitud::DOUBLE AS longitud, indice_des,
       COLUMNS('^consumo_')::DOUBLE
FROM old_fact_consumo
JOIN old_dim_tiempo USING (id_tiempo)
JOIN old_dim_ubicacion USING (id_ubicacion)
JOIN old_dim_indice_des USING (id_indice_des)
