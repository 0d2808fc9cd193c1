-- The days with implausible, repeated or conflicting readings.
SELECT fecha_hora::DATE AS fecha, count(*) AS lecturas,
       count(*) FILTER (temperatura < -40 OR temperatura > 60 OR lluvia < 0 OR lluvia > 500
                        OR humedad_relativa < 0 OR humedad_relativa > 100) AS implausible,
       count(*) - count(DISTINCT fecha_hora) AS repeated,
       count(DISTINCT fecha_hora) FILTER (versions > 1) AS conflicting
FROM (SELECT *, greatest(count(DISTINCT temperatura) OVER moment,
                         count(DISTINCT lluvia) OVER moment,
                         count(DISTINCT humedad_relativa) OVER moment) AS versions
      FROM staging_clima
      WHERE fecha_hora IS NOT NULL
      WINDOW moment AS (PARTITION BY fecha_hora))
GROUP BY ALL
HAVING implausible + repeated > 0
