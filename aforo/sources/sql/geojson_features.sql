-- One row per feature of the map documents.
SELECT file_name, feature_no::INT AS feature_no, feature ->> '$.properties.NOMGEO' AS nombre,
       feature ->> '$.geometry.type' AS geometry_type,
       if(geometry_type = 'Polygon',
          try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][]), NULL) AS rings
FROM (SELECT file_name, unnest(listed) AS feature, generate_subscripts(listed, 1) AS feature_no
      FROM (SELECT file_name, if(json_valid(body), body, NULL) -> '$.features[*]' AS listed
            FROM mapa_geojson))
