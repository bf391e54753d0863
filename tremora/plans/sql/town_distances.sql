-- Haversine km (radius 6371, atan2 form, inner term clamped to [0, 1]) between ordered town pairs.
WITH p AS (
    SELECT a.town_id AS from_town, b.town_id AS to_town,
           least(greatest(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2),
               0.0), 1.0) AS h
    FROM towns a JOIN towns b ON a.town_id <> b.town_id
)
SELECT from_town, to_town, 6371.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) AS km FROM p
