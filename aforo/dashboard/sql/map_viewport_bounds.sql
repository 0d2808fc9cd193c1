-- The bounds of the last matching shape of each file, or of all its shapes.
SELECT selection, file_name, chosen IS NOT NULL AS matched, min(point[1]) AS min_lon,
       min(point[2]) AS min_lat, max(point[1]) AS max_lon, max(point[2]) AS max_lat
FROM (SELECT *, unnest(flatten(rings)) AS point
      FROM (SELECT *, max(if(wanted != '' AND wanted = name_key, feature_no, NULL))
                          OVER (PARTITION BY selection, file_name) AS chosen
            FROM keyed_selections JOIN keyed_features ON geometry_type = 'Polygon'))
WHERE feature_no = coalesce(chosen, feature_no)
GROUP BY ALL
