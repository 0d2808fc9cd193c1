-- Wet readings in time order, cut wherever six hours or more pass.
SELECT min(fecha_hora) AS started, max(fecha_hora) AS ended, count(*) AS lecturas,
       sum(lluvia) AS lluvia_total
FROM (SELECT *, count(*) FILTER (after_pause) OVER (ORDER BY fecha_hora) AS event
      FROM (SELECT *, fecha_hora >= lag(fecha_hora) OVER (ORDER BY fecha_hora) + INTERVAL 6 HOUR
                          AS after_pause
            FROM staging_clima WHERE fecha_hora IS NOT NULL AND lluvia > 0))
GROUP BY event
