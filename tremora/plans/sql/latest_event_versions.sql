-- One current record per event code: the latest `updated`, then the larger mag, then the
-- larger time text (remaining columns break any further tie); `versions` counts all its rows.
SELECT event_code, time, latitude, longitude, depth, mag, mag_type, nst, gap, rms, net,
       updated, place, type, status, versions
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY event_code) AS versions,
           row_number() OVER (
               PARTITION BY event_code
               ORDER BY updated DESC NULLS LAST, mag DESC NULLS LAST, time DESC NULLS LAST,
                        latitude DESC NULLS LAST, longitude DESC NULLS LAST, depth DESC NULLS LAST,
                        mag_type DESC NULLS LAST, nst DESC NULLS LAST, gap DESC NULLS LAST,
                        rms DESC NULLS LAST, net DESC NULLS LAST, place DESC NULLS LAST,
                        type DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM quake_feed
)
WHERE rn = 1
