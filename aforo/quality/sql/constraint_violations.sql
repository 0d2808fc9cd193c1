-- The violations of each rule of the schema.
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations
FROM (
    SELECT 'old_dim_tiempo', unnest([
        ('not_null', 'fecha', count(*) - count(fecha)),
        ('not_null', 'anio', count(*) - count(anio)),
        ('not_null', 'mes', count(*) - count(mes)),
        ('not_null', 'dia', count(*) - count(dia)),
        ('not_null', 'bimestre', count(*) - count(bimestre)),
        ('range', 'mes', count(*) FILTER (mes NOT BETWEEN 1 AND 12)),
        ('range', 'dia', count(*) FILTER (dia NOT BETWEEN 1 AND 31)),
        ('range', 'bimestre', count(*) FILTER (bimestre NOT BETWEEN 1 AND 6))])
    FROM old_dim_tiempo
    UNION ALL
    SELECT 'old_dim_tiempo', ('unique', 'id_tiempo', count(*))
    FROM (SELECT 1 FROM old_dim_tiempo GROUP BY id_tiempo HAVING count(id_tiempo) > 1)
    UNION ALL
    SELECT 'old_dim_tiempo', ('unique', 'fecha', count(*))
    FROM (SELECT 1 FROM old_dim_tiempo GROUP BY fecha HAVING count(fecha) > 1)
    UNION ALL
    SELECT 'old_dim_ubicacion', unnest([
        ('not_null', 'alcaldia', count(*) - count(alcaldia)),
        ('not_null', 'colonia', count(*) - count(colonia)),
        ('length', 'alcaldia', count(*) FILTER (length(alcaldia) > 255)),
        ('length', 'colonia', count(*) FILTER (length(colonia) > 255))])
    FROM old_dim_ubicacion
    UNION ALL
    SELECT 'old_dim_ubicacion', ('unique', 'id_ubicacion', count(*))
    FROM (SELECT 1 FROM old_dim_ubicacion GROUP BY id_ubicacion HAVING count(id_ubicacion) > 1)
    UNION ALL
    SELECT 'old_dim_ubicacion', ('unique', 'alcaldia,colonia', count(*))
    FROM (SELECT 1 FROM old_dim_ubicacion GROUP BY alcaldia, colonia
          HAVING count(alcaldia || colonia) > 1)
    UNION ALL
    SELECT 'old_dim_indice_des', unnest([
        ('not_null', 'indice_des', count(*) - count(indice_des)),
        ('length', 'indice_des', count(*) FILTER (length(indice_des) > 50))])
    FROM old_dim_indice_des
    UNION ALL
    SELECT 'old_dim_indice_des', ('unique', 'id_indice_des', count(*))
    FROM (SELECT 1 FROM old_dim_indice_des GROUP BY id_indice_des HAVING count(id_indice_des) > 1)
    UNION ALL
    SELECT 'old_dim_indice_des', ('unique', 'indice_des', count(*))
    FROM (SELECT 1 FROM old_dim_indice_des GROUP BY indice_des HAVING count(indice_des) > 1)
    UNION ALL
    SELECT 'old_fact_consumo', unnest([
        ('not_null', 'id_tiempo', count(*) - count(id_tiempo)),
        ('not_null', 'id_ubicacion', count(*) - count(id_ubicacion)),
        ('not_null', 'id_indice_des', count(*) - count(id_indice_des))])
    FROM old_fact_consumo
    UNION ALL
    SELECT 'old_fact_consumo', ('unique', 'id_fact', count(*))
    FROM (SELECT 1 FROM old_fact_consumo GROUP BY id_fact HAVING count(id_fact) > 1)
    UNION ALL
    SELECT 'old_fact_clima', unnest([
        ('not_null', 'id_tiempo', count(*) - count(id_tiempo))])
    FROM old_fact_clima
    UNION ALL
    SELECT 'old_fact_clima', ('unique', 'id_fact_clima', count(*))
    FROM (SELECT 1 FROM old_fact_clima GROUP BY id_fact_clima HAVING count(id_fact_clima) > 1)
    UNION ALL
    SELECT 'old_fact_clima', ('unique', 'id_tiempo', count(*))
    FROM (SELECT 1 FROM old_fact_clima GROUP BY id_tiempo HAVING count(id_tiempo) > 1)
) AS findings(table_name, finding)
