-- The facts above three times the median of their site.
SELECT alcaldia, colonia, latitud, longitud, fecha, consumo_total,
       middle::DOUBLE AS site_median, consumo_total / middle AS ratio
FROM facts
JOIN (SELECT alcaldia, colonia, latitud, longitud, median(consumo_total::DECIMAL(30, 11)) AS middle
      FROM facts GROUP BY ALL HAVING count(consumo_total) >= 6)
    USING (alcaldia, colonia, latitud, longitud)
WHERE middle > 0 AND consumo_total > 3 * middle
