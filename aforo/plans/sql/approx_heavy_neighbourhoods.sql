-- The neighbourhoods with at least one percent of their borough's facts.
SELECT alcaldia, colonia, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY alcaldia))::BIGINT AS borough_rows
FROM facts
GROUP BY alcaldia, colonia
QUALIFY estimated_rows * 100 >= borough_rows
