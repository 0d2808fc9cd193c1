-- What becomes of the staged rows.
WITH fates AS (
    SELECT 'consumo' AS feed, consumo_total AS measure,
           CASE WHEN fecha_referencia IS NULL THEN 'no_date'
                WHEN alcaldia IS NULL THEN 'no_borough'
                WHEN colonia IS NULL THEN 'no_neighbourhood'
                WHEN indice_des IS NULL THEN 'no_tier' ELSE 'loaded' END AS outcome
    FROM staging_consumo
    UNION ALL
    SELECT 'clima', lluvia, if(fecha_hora IS NULL, 'no_date', 'loaded') FROM staging_clima
), possible(feed, outcome) AS (
    SELECT 'consumo', unnest(['no_date', 'no_borough', 'no_neighbourhood', 'no_tier', 'loaded'])
    UNION ALL
    SELECT 'clima', unnest(['no_date', 'loaded'])
)
SELECT feed, outcome, count(fates.feed) AS registros, sum(measure) AS amount
FROM possible LEFT JOIN fates USING (feed, outcome)
GROUP BY ALL
