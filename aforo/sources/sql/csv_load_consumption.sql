-- The typed rows of the consumption files that have no malformed line.
SELECT file_name,
       try_cast(fields[1] AS DATE) AS fecha_referencia,
       try_cast(fields[2] AS INT) AS anio,
       try_cast(fields[3] AS INT) AS bimestre,
       try_cast(fields[4] AS DECIMAL(28, 10)) AS consumo_total_mixto,
       try_cast(fields[5] AS DECIMAL(28, 10)) AS consumo_prom_dom,
       try_cast(fields[6] AS DECIMAL(28, 10)) AS consumo_total_dom,
       try_cast(fields[7] AS DECIMAL(28, 10)) AS consumo_prom_mixto,
       try_cast(fields[8] AS DECIMAL(28, 10)) AS consumo_total,
       try_cast(fields[9] AS DECIMAL(28, 10)) AS consumo_prom,
       try_cast(fields[10] AS DECIMAL(28, 10)) AS consumo_prom_no_dom,
       try_cast(fields[11] AS DECIMAL(28, 10)) AS consumo_total_no_dom,
       fields[12] AS indice_des,
       fields[13] AS colonia,
       fields[14] AS alcaldia,
       try_cast(fields[15] AS DECIMAL(28, 10)) AS latitud,
       try_cast(fields[16] AS DECIMAL(28, 10)) AS longitud
FROM csv_lines
WHERE feed = 'consumo'
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
