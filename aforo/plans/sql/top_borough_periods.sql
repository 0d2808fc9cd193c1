-- The ten largest totals of one borough in one period.
SELECT row_number() OVER (
    ORDER BY total_agua DESC NULLS FIRST, anio, bimestre, alcaldia) AS row_no, *
FROM borough_by_period
QUALIFY row_no <= 10
