-- Each feature with the last-ranked borough of its name.
SELECT file_name, feature_no, nombre, ranking IS NOT NULL AS has_data,
       total_agua, consumo_promedio, ranking, band
FROM keyed_features
LEFT JOIN (SELECT keyed_boroughs.*, band
           FROM keyed_boroughs JOIN intensity_bands USING (filtro, alcaldia)
           WHERE filtro = 0
           QUALIFY ranking = max(ranking) OVER (PARTITION BY name_key)) USING (name_key)
