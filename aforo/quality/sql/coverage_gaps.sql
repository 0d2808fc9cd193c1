-- The expected boroughs that no fact names.
SELECT alcaldia AS alcaldia_sin_datos
FROM alcaldias_mapa
WHERE translate(lower(alcaldia), 'áéíóúü', 'aeiouu')
      NOT IN (SELECT translate(lower(alcaldia), 'áéíóúü', 'aeiouu') FROM facts)
