-- The first and last borough of each filter, an unknown total counting as zero.
SELECT filtro,
       sorted[1].alcaldia AS high_alcaldia, sorted[1].total_agua AS high_total,
       sorted[1].ranking AS high_ranking,
       sorted[-1].alcaldia AS low_alcaldia, sorted[-1].total_agua AS low_total,
       sorted[-1].ranking AS low_ranking
FROM (SELECT range::INT AS filtro FROM range(8))
LEFT JOIN (SELECT filtro, list(ranked ORDER BY coalesce(total_agua, 0) DESC, ranking) AS sorted
           FROM borough_ranking AS ranked GROUP BY filtro) USING (filtro)
