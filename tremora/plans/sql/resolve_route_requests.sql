-- Requests with origin and destination matched exactly to town names, and a status.
SELECT r.request_id, r.year, r.mode,
       CASE WHEN o.town_name IS NULL OR d.town_name IS NULL THEN 'unknown_town'
            WHEN r.origin = r.destination THEN 'same_town' ELSE 'ok' END AS status,
       o.latitude AS start_lat, o.longitude AS start_lon, d.latitude AS end_lat, d.longitude AS end_lon
FROM trip_requests r
LEFT JOIN towns o ON o.town_name = r.origin
LEFT JOIN towns d ON d.town_name = r.destination
