-- Cleaned catalog: earthquake rows of the feed with parsed UTC times and date parts.
SELECT CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS time,
       CAST(year(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS INTEGER) AS day,
       latitude, longitude, depth, mag, place
FROM quake_feed
WHERE type = 'earthquake'
