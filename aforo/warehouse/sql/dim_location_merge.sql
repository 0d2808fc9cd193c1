-- The stored locations and the unseen ones, without the new ids.
SELECT * RENAME (id_ubicacion AS old_id) FROM old_dim_ubicacion
UNION ALL BY NAME
SELECT * FROM dim_location ANTI JOIN old_dim_ubicacion USING (alcaldia, colonia)
