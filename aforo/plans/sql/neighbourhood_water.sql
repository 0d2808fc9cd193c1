-- Water per neighbourhood and period.
SELECT alcaldia, colonia, anio, bimestre, round(sum(consumo_total), 2) AS total_agua
FROM facts
GROUP BY ALL
