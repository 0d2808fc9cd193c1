-- The stored facts with an id that does not resolve.
WITH checked AS (
    SELECT *, concat_ws(',',
        if(id_tiempo IN (SELECT id_tiempo FROM old_dim_tiempo), NULL, 'id_tiempo'),
        if(id_indice_des IN (SELECT id_indice_des FROM old_dim_indice_des), NULL, 'id_indice_des'),
        if(id_ubicacion IN (SELECT id_ubicacion FROM old_dim_ubicacion), NULL, 'id_ubicacion')
    ) AS unresolved
    FROM old_fact_consumo
)
SELECT * FROM checked WHERE unresolved != ''
