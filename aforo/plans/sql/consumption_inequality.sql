-- Median and Gini coefficient, the latter from the gaps between sorted values.
SELECT anio, tier AS indice_des, count(*) AS registros, median(value) AS mediana,
       sum(gap * below * (size - below)) / nullif(count(*) * sum(value), 0) AS gini
FROM (SELECT *, value - lag(value, 1, value) OVER ascending AS gap,
             row_number() OVER ascending - 1 AS below,
             count(*) OVER (PARTITION BY anio, tier) AS size
      FROM (SELECT anio, unnest([indice_des, NULL]) AS tier, consumo_prom::DOUBLE AS value
            FROM facts WHERE consumo_prom >= 0)
      WINDOW ascending AS (PARTITION BY anio, tier ORDER BY value))
GROUP BY anio, tier
