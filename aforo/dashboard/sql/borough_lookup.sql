-- The best-ranked borough that each request's selection spells.
SELECT request_id, borough.alcaldia, total_agua, ranking
FROM dashboard_requests AS request
JOIN keyed_selections ON selection = request.alcaldia AND selection != ''
JOIN keyed_boroughs AS borough ON name_key = wanted AND filtro = coalesce(bimestre, 0)
QUALIFY ranking = min(ranking) OVER (PARTITION BY request_id)
