-- The period summary as text.
SELECT anio || ' B' || bimestre AS periodo, row_number() OVER (ORDER BY anio, bimestre) AS row_no,
       cells[1] AS total, cells[2] AS promedio, cells[3] || ' C' AS temperatura,
       cells[4] || ' mm' AS lluvia, dias_ola_calor
FROM (SELECT *, list_transform([total_agua, consumo_promedio, temp_promedio, total_lluvia],
                 lambda number, place: if(number < 0, '-', '') || regexp_replace(
                     format('{:,.2f}', if(place = 1, round(abs(coalesce(number, 0)))::DOUBLE,
                                          round(abs(coalesce(number, 0)), 2)::DOUBLE)),
                     '\.00$|0$', '')) AS cells
      FROM period_summary)
