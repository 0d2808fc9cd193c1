-- The four consumption sections of the supplementary report.
SELECT section, row_no, anio, bimestre, coalesce(alcaldia, indice_des) AS name,
       total_agua, consumo_promedio, registros
FROM (
    SELECT 'top_boroughs' AS section, * FROM top_boroughs
    UNION ALL BY NAME
    SELECT 'tier_totals' AS section, * FROM tier_totals
    UNION ALL BY NAME
    SELECT 'borough_periods' AS section, *, row_number() OVER (
        ORDER BY anio, bimestre, total_agua DESC NULLS FIRST, alcaldia) AS row_no
    FROM borough_by_period QUALIFY row_no <= 20
    UNION ALL BY NAME
    SELECT 'tier_periods' AS section, *, row_number() OVER (
        ORDER BY anio, bimestre, total_agua DESC NULLS FIRST, indice_des) AS row_no
    FROM tier_by_period
)
