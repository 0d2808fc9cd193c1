-- The typed rows of the weather files that have no malformed line.
SELECT file_name,
       try_cast(fields[1] AS TIMESTAMP) AS fecha_hora,
       try_cast(fields[2] AS DECIMAL(28, 10)) AS temperatura,
       try_cast(fields[3] AS INT) AS humedad_relativa,
       try_cast(fields[4] AS DECIMAL(28, 10)) AS lluvia
FROM csv_lines
WHERE feed = 'clima'
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
