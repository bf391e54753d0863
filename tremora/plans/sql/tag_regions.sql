-- Zone of every panel cell: the lowest-priority inclusive box holding it, else 'Other Seismic Zone'.
-- uses: p=build_panel
WITH cells AS (SELECT DISTINCT grid_lat, grid_lon FROM p)
SELECT c.grid_lat, c.grid_lon,
       coalesce(arg_min(b.zone_name, b.priority), 'Other Seismic Zone') AS zone_name
FROM cells c
LEFT JOIN zone_boxes b
  ON c.grid_lat BETWEEN b.lat_min AND b.lat_max AND c.grid_lon BETWEEN b.lon_min AND b.lon_max
GROUP BY c.grid_lat, c.grid_lon
