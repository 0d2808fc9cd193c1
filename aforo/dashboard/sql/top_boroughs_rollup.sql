-- The requested lists of largest boroughs.
SELECT bimestre, top_n, ranking AS row_no, alcaldia, total_agua, consumo_promedio
FROM (SELECT DISTINCT bimestre, top_n FROM dashboard_requests)
JOIN borough_ranking ON filtro = coalesce(bimestre, 0)
WHERE ranking <= least(greatest(coalesce(top_n, 10), 1), 20)
