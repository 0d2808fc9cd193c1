-- The readings of each day. A mean is cut one place late and then rounded, which is exact.
SELECT fecha_hora::DATE AS fecha, count(*) AS lecturas,
       max(temperatura) AS temp_maxima, min(temperatura) AS temp_minima,
       round((sum(temperatura) * 100000000000)::HUGEINT
             // count(temperatura) * 0.00000000001, 10)::DECIMAL(28, 10) AS temp_promedio,
       round((sum(humedad_relativa) * 100000000000)::HUGEINT
             // count(humedad_relativa) * 0.00000000001, 10)::DECIMAL(28, 10) AS humedad_promedio,
       sum(lluvia) AS lluvia_total
FROM staging_clima
WHERE fecha_hora IS NOT NULL
GROUP BY ALL
