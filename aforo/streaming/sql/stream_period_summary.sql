-- Once both feeds are used up, the stored summary is that of a batch run.
SELECT *
FROM period_summary
