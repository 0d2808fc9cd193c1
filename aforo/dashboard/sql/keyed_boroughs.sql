-- The ranked boroughs with the match key of their name.
SELECT *,
       trim(regexp_replace(lower(strip_accents(coalesce(alcaldia, ''))), '[^a-z0-9]+', ' ', 'g'))
           AS name_key
FROM borough_ranking
