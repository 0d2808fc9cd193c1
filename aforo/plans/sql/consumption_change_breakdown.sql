-- Each borough's change from the period before, split by the sites that stayed, came and went.
WITH amounts AS (
    SELECT alcaldia, colonia, latitud, longitud, anio * 6 + bimestre - 1 AS period,
           sum(consumo_total) AS water
    FROM facts GROUP BY ALL
), steps AS (
    SELECT coalesce(a.alcaldia, b.alcaldia) AS alcaldia, coalesce(a.period, b.period + 1) AS period,
           coalesce(a.latitud, b.latitud) + coalesce(a.longitud, b.longitud) IS NOT NULL AS located,
           a.water AS later, b.water AS earlier
    FROM amounts a FULL JOIN amounts b
      ON a.alcaldia = b.alcaldia AND a.colonia = b.colonia AND a.period = b.period + 1
     AND a.latitud IS NOT DISTINCT FROM b.latitud AND a.longitud IS NOT DISTINCT FROM b.longitud
)
SELECT alcaldia, (period // 6)::INT AS anio, (period % 6 + 1)::INT AS bimestre,
       count(later - earlier) FILTER (located) AS sites_continuing,
       count(later) FILTER (located AND earlier IS NULL) AS sites_entered,
       count(earlier) FILTER (located AND later IS NULL) AS sites_left,
       coalesce(sum(earlier), 0) AS previous_total, coalesce(sum(later), 0) AS current_total,
       coalesce(sum(later - earlier) FILTER (located), 0) AS continuing_change,
       coalesce(sum(later) FILTER (located AND earlier IS NULL), 0) AS entered_total,
       coalesce(sum(earlier) FILTER (located AND later IS NULL), 0) AS left_total,
       coalesce(sum(coalesce(later, 0) - coalesce(earlier, 0)) FILTER (NOT located), 0)
           AS unlocated_change
FROM steps
WHERE period > (SELECT min(period) FROM amounts) AND period <= (SELECT max(period) FROM amounts)
GROUP BY alcaldia, period
