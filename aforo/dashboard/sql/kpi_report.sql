-- The headline figures as text.
SELECT filtro, cells[1] AS total, cells[2] AS promedio, bimestres,
       if(r IS NULL, 'N/D', cells[3]) AS correlacion
FROM (SELECT *, correlacion_consumo_temperatura::DECIMAL(13, 12) AS r,
             list_transform([consumo_total::DECIMAL(38, 12), consumo_promedio::DECIMAL(38, 12), r],
                 lambda number, place: if(number < 0, '-', '') || regexp_replace(
                     format('{:,.2f}', if(place = 1, round(abs(coalesce(number, 0)))::DOUBLE,
                                          round(abs(coalesce(number, 0)), 2)::DOUBLE)),
                     '\.00$|0$', '')) AS cells
      FROM dashboard_kpis)
