-- Distinct cells holding any catalog event (half-to-even rounding), and the catalog's UTC years.
-- uses: c=clean_catalog
SELECT DISTINCT 'cell' AS kind, CAST(round_even(latitude, 0) AS INTEGER) AS grid_lat,
       CAST(round_even(longitude, 0) AS INTEGER) AS grid_lon, CAST(NULL AS INTEGER) AS year
FROM c
UNION ALL
SELECT DISTINCT 'year', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), year FROM c
