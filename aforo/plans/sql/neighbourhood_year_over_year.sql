-- Each period beside the same one a year earlier, and the year so far.
SELECT this.*, earlier.total_agua AS previous_total,
       if(previous_total > 0, (this.total_agua - previous_total) / previous_total, NULL)
           AS change_ratio,
       sum(this.total_agua) OVER (
           PARTITION BY this.alcaldia, this.colonia, this.anio ORDER BY this.bimestre
       ) AS year_to_date
FROM neighbourhood_water AS this
LEFT JOIN neighbourhood_water AS earlier
    ON earlier.alcaldia = this.alcaldia AND earlier.colonia = this.colonia
   AND earlier.bimestre = this.bimestre AND earlier.anio = this.anio - 1
