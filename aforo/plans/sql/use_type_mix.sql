-- Each kind of use per period and borough, with its share of the three.
SELECT anio, bimestre, alcaldia, uso, round(sum(total), 2) AS total_agua,
       round(trunc(sum(prom) * 1000)::HUGEINT // count(prom) * 0.001, 2) AS consumo_promedio,
       count(total) AS registros,
       total_agua / nullif(sum(total_agua) OVER (PARTITION BY anio, bimestre, alcaldia), 0) AS share
FROM (SELECT anio, bimestre, alcaldia, unnest(['dom', 'no_dom', 'mixto']) AS uso,
             unnest([consumo_total_dom, consumo_total_no_dom, consumo_total_mixto]) AS total,
             unnest([consumo_prom_dom, consumo_prom_no_dom, consumo_prom_mixto]) AS prom
      FROM facts)
GROUP BY anio, bimestre, alcaldia, uso
