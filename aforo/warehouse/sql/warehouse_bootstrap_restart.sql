-- What readers see after a stopped start and two undisturbed ones.
SELECT run_no,
       CASE WHEN run_no = 1 THEN 'stopped' WHEN visible = 0 THEN 'failed'
            WHEN run_no = 2 THEN 'loaded' ELSE 'skipped' END AS outcome,
       dates * visible AS dates, locations * visible AS locations, tiers * visible AS tiers,
       consumption_rows * visible AS consumption_rows, weather_rows * visible AS weather_rows
FROM (SELECT *, (run_no > 1 AND consumption_rows > 0 AND weather_rows > 0)::INT AS visible
      FROM (SELECT unnest([1, 2, 3]) AS run_no, * FROM table_sizes))
