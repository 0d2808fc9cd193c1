-- Every data line of both feeds with its field values and its fault, if it has one.
WITH delivered AS (
    SELECT 'consumo' AS feed, *, 'NA' AS null_token,
           string_split('date int int dec dec dec dec dec dec dec dec 50 255 255 dec dec', ' ')
               AS kinds
    FROM consumo_csv
    UNION ALL BY NAME
    SELECT 'clima' AS feed, *, ['time', 'dec', 'int', 'dec'] AS kinds FROM clima_csv
), split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           list_transform(raw, lambda field: CASE
               WHEN field = null_token THEN NULL
               WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
               ELSE field END) AS fields
    FROM delivered WHERE line_no != 1
), checked AS (
    SELECT *, list_position(list_transform(fields, lambda field, place: field IS NULL OR
        CASE kinds[place]
            WHEN 'date' THEN field SIMILAR TO '\d{4}-\d\d-\d\d'
                AND coalesce(year(try_cast(field AS DATE)), 0) > 0
            WHEN 'time' THEN field SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){1,2}'
                AND coalesce(year(try_cast(field[:10] AS DATE)), 0) > 0
            WHEN 'int' THEN field SIMILAR TO '[+-]?\d+' AND try_cast(field AS INT) IS NOT NULL
            WHEN 'dec' THEN field SIMILAR TO '[+-]?\d+(\.\d+)?'
                AND try_cast(field AS DECIMAL(28, 10)) IS NOT NULL
            ELSE length(field) <= try_cast(kinds[place] AS INT)
        END), false) AS first_fault
    FROM split
)
SELECT feed, file_name, line_no, line_text, fields,
       CASE WHEN array_to_string(raw, ',') IS DISTINCT FROM line_text THEN 'quoting'
            WHEN len(raw) != len(kinds) THEN 'field_count'
            WHEN kinds[first_fault] IN ('50', '255') THEN 'too_long'
            WHEN first_fault IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason IN ('too_long', 'bad_value'), first_fault, NULL)::INT AS field_no
FROM checked
