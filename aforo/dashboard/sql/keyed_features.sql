-- The map features with the match key of their name.
SELECT *,
       trim(regexp_replace(lower(strip_accents(coalesce(nombre, ''))), '[^a-z0-9]+', ' ', 'g'))
           AS name_key
FROM geojson_features
