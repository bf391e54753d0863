-- Missing values per catalog column, nine rows, zeros included.
-- uses: c=clean_catalog
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM (
    SELECT 'time' AS column_name, count(*) - count(time) AS missing FROM c
    UNION ALL SELECT 'year', count(*) - count(year) FROM c
    UNION ALL SELECT 'month', count(*) - count(month) FROM c
    UNION ALL SELECT 'day', count(*) - count(day) FROM c
    UNION ALL SELECT 'latitude', count(*) - count(latitude) FROM c
    UNION ALL SELECT 'longitude', count(*) - count(longitude) FROM c
    UNION ALL SELECT 'depth', count(*) - count(depth) FROM c
    UNION ALL SELECT 'mag', count(*) - count(mag) FROM c
    UNION ALL SELECT 'place', count(*) - count(place) FROM c
)
