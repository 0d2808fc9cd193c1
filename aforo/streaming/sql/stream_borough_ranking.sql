-- Each period's boroughs, largest first.
SELECT *, row_number() OVER (
    PARTITION BY anio, bimestre ORDER BY total_agua DESC NULLS FIRST, alcaldia) AS ranking
FROM borough_by_period
