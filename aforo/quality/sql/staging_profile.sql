-- The profile of every staged column, taken from its values as text.
WITH cells AS (
    SELECT 'staging_consumo' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_consumo)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_clima', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_clima)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, if(column_name IN ('indice_des', 'colonia', 'alcaldia'), cell, NULL) AS words,
           if(column_name LIKE 'fecha%', cell[:10], NULL)::DATE AS day,
           if(words IS NULL AND day IS NULL, cell, NULL)::DECIMAL(28, 10) AS number
    FROM cells
)
SELECT table_name, column_name, count(*) AS registros, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(number) AS min_number, max(number) AS max_number,
       min(day) AS min_date, max(day) AS max_date, max(length(words))::INT AS max_length
FROM typed
GROUP BY ALL
