-- The consumption fact under its natural keys.
SELECT fecha, alcaldia, colonia, indice_des,
       consumo_total_mixto, consumo_prom_dom, consumo_total_dom, consumo_prom_mixto,
       consumo_total, consumo_prom, consumo_prom_no_dom, consumo_total_no_dom
FROM facts
