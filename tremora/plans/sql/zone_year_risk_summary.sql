-- Per zone (lowest-priority inclusive box, else 'Other Seismic Zone') and pivot year: rows by
-- risk label, all rows, peak max_mag_3yr and the sum of eq_count_1yr.
-- uses: l=label_panel
WITH cells AS (SELECT DISTINCT grid_lat, grid_lon FROM l),
zoned AS (
    SELECT c.grid_lat, c.grid_lon, coalesce(arg_min(b.zone_name, b.priority), 'Other Seismic Zone') AS zone_name
    FROM cells c LEFT JOIN zone_boxes b
      ON c.grid_lat BETWEEN b.lat_min AND b.lat_max AND c.grid_lon BETWEEN b.lon_min AND b.lon_max
    GROUP BY c.grid_lat, c.grid_lon
)
SELECT z.zone_name, l.year,
       CAST(count(*) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE l.risk_label = 'Low') AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE l.risk_label = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE l.risk_label = 'High') AS BIGINT) AS high,
       max(l.max_mag_3yr) AS max_mag,
       CAST(sum(l.eq_count_1yr) AS BIGINT) AS events
FROM l JOIN zoned z USING (grid_lat, grid_lon)
GROUP BY z.zone_name, l.year
