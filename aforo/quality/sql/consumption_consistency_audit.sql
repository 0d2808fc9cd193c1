-- The records of each borough that contradict themselves.
SELECT alcaldia, count(*) AS registros,
       count(*) FILTER (anio != year(fecha_referencia)
                        OR bimestre != (month(fecha_referencia) + 1) // 2) AS wrong_period,
       count(*) FILTER (abs(consumo_total - list_sum(
           [consumo_total_dom, consumo_total_no_dom, consumo_total_mixto])) > 0.01)
           AS total_mismatch,
       count(*) FILTER (lowest < 0) AS negative
FROM (SELECT *, least(*COLUMNS('^consumo_')) AS lowest FROM staging_consumo)
GROUP BY alcaldia
