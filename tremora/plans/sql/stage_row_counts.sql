-- Rows at each stage: raw feed, catalog, distinct cells, panel, train and test pivot years.
-- uses: c=clean_catalog, p=build_panel
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM quake_feed
UNION ALL SELECT 'cleaned', count(*) FROM c
UNION ALL SELECT 'cells', count(*) FROM (SELECT DISTINCT round_even(latitude, 0), round_even(longitude, 0) FROM c)
UNION ALL SELECT 'panel', count(*) FROM p
UNION ALL SELECT 'train', count(*) FILTER (WHERE year < 2019) FROM p
UNION ALL SELECT 'test', count(*) FILTER (WHERE year >= 2019) FROM p
