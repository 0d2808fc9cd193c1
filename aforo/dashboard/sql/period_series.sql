-- The periods that each filter keeps.
SELECT unnest([0, bimestre]) AS filtro, *
FROM period_summary
