-- Known event of the row's year whose inclusive box holds the cell (lowest priority wins);
-- else a rupture label with max_mag_3yr rounded half-up to one decimal when it is >= 7;
-- else the swarm label.
-- uses: p=build_panel
WITH hit AS (
    SELECT p.grid_lat, p.grid_lon, p.year, arg_min(q.label, q.priority) AS known
    FROM p JOIN notable_quakes q
      ON q.year = p.year AND p.grid_lat BETWEEN q.lat_min AND q.lat_max AND p.grid_lon BETWEEN q.lon_min AND q.lon_max
    GROUP BY p.grid_lat, p.grid_lon, p.year
)
SELECT p.grid_lat, p.grid_lon, p.year,
       coalesce(h.known,
                CASE WHEN p.max_mag_3yr >= 7
                     THEN 'Major Event Rupture (M' || CAST(round(CAST(p.max_mag_3yr AS DECIMAL(18, 6)), 1) AS VARCHAR) || ')'
                     ELSE 'Localized Swarm / High Stress Drift' END) AS reference
FROM p LEFT JOIN hit h USING (grid_lat, grid_lon, year)
