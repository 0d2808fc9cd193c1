-- The stored dates and the unseen ones, without the new ids.
SELECT * RENAME (id_tiempo AS old_id) FROM old_dim_tiempo
UNION ALL BY NAME
SELECT * FROM dim_time ANTI JOIN old_dim_tiempo USING (fecha)
