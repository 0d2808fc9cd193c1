-- The hot cells, each with the first cell that a chain of neighbours leads to.
WITH RECURSIVE cells AS (
    SELECT floor(latitud * 500)::BIGINT AS cell_y, floor(longitud * 500)::BIGINT AS cell_x,
           count(*) AS registros, sum(consumo_prom) AS water
    FROM facts WHERE latitud + longitud + consumo_prom IS NOT NULL GROUP BY ALL
), hot AS (
    SELECT * FROM cells
    QUALIFY water * (sum(registros) OVER ())::BIGINT > registros * sum(water) OVER ()
), touching AS (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS other
    FROM hot AS a JOIN hot AS b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING cell = min(other)
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell)
)
SELECT cell_y, cell_x, registros, min(origin)[1] AS region_y, min(origin)[2] AS region_x,
       count(*) OVER (PARTITION BY min(origin)) AS region_cells
FROM hot JOIN reached ON cell = [cell_y, cell_x]
GROUP BY cell_y, cell_x, registros
