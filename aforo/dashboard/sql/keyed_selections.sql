-- The distinct selections with their match key.
SELECT DISTINCT alcaldia AS selection,
       trim(regexp_replace(lower(strip_accents(coalesce(alcaldia, ''))), '[^a-z0-9]+', ' ', 'g'))
           AS wanted
FROM dashboard_requests
