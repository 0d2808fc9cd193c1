-- Each borough's band relative to the largest of its filter.
SELECT filtro, alcaldia, total_agua, nullif(total_agua, 0)::DOUBLE / nullif(high, 0) AS ratio,
       (ratio >= 0.2)::INT + (ratio >= 0.4)::INT + (ratio >= 0.6)::INT + (ratio >= 0.8)::INT
           AS band,
       high * 0.2 AS legend_low, high AS legend_high
FROM (SELECT *, greatest(max(total_agua) OVER (PARTITION BY filtro), 0)::DOUBLE AS high
      FROM borough_ranking)
