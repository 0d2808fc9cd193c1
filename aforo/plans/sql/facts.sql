-- The staged consumption records that a load keeps, with the period of their date.
SELECT * EXCLUDE (fecha_referencia, anio, bimestre), fecha_referencia AS fecha,
       year(fecha_referencia)::INT AS anio, ((month(fecha_referencia) + 1) // 2)::INT AS bimestre
FROM staging_consumo
WHERE fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL
  AND colonia IS NOT NULL AND indice_des IS NOT NULL
