-- What each location holds once the feed is used up, without its id.
SELECT alcaldia, colonia, count(fecha) AS registros, count(DISTINCT fecha) AS dates,
       count(DISTINCT indice_des) AS tiers, sum(consumo_total) AS consumo_total
FROM dim_location LEFT JOIN facts USING (alcaldia, colonia)
GROUP BY ALL
