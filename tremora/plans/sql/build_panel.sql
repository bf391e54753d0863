-- Cell-by-year panel of trailing 3-year history and next-year targets, pivot years 2002..2024.
WITH ev AS (
    SELECT CAST(round_even(latitude, 0) AS INTEGER) AS grid_lat,
           CAST(round_even(longitude, 0) AS INTEGER) AS grid_lon,
           CAST(year(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS INTEGER) AS year,
           depth, mag
    FROM quake_feed WHERE type = 'earthquake'
), cy AS (
    SELECT grid_lat, grid_lon, year, count(*) AS n, count(mag) AS n_mag,
           sum(CAST(mag AS DECIMAL(24, 6))) AS sum_mag, max(mag) AS max_mag,
           count(depth) AS n_depth, sum(CAST(depth AS DECIMAL(24, 6))) AS sum_depth,
           coalesce(sum(pow(10.0, 1.5 * mag)), 0.0) AS energy
    FROM ev GROUP BY grid_lat, grid_lon, year
), dense AS (
    SELECT c.grid_lat, c.grid_lon, y.year,
           coalesce(cy.n, 0) AS n, coalesce(cy.n_mag, 0) AS n_mag, cy.sum_mag, cy.max_mag,
           coalesce(cy.n_depth, 0) AS n_depth, cy.sum_depth, coalesce(cy.energy, 0.0) AS energy
    FROM (SELECT DISTINCT grid_lat, grid_lon FROM cy) c
    CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2000, 2026)) y
    LEFT JOIN cy ON cy.grid_lat = c.grid_lat AND cy.grid_lon = c.grid_lon AND cy.year = y.year
), w AS (
    SELECT grid_lat, grid_lon, year, n AS n1, n_mag AS nm1, sum_mag AS sm1, energy AS e1,
           sum(n) OVER w3 AS n3, sum(n_mag) OVER w3 AS nm3, sum(sum_mag) OVER w3 AS sm3,
           max(max_mag) OVER w3 AS mx3, sum(n_depth) OVER w3 AS nd3, sum(sum_depth) OVER w3 AS sd3,
           sum(energy) OVER w3 AS e3,
           sum(n) OVER wp AS np, sum(n_mag) OVER wp AS nmp, sum(sum_mag) OVER wp AS smp,
           lead(n) OVER wo AS tn, lead(max_mag) OVER wo AS tmax, lead(energy) OVER wo AS te
    FROM dense
    WINDOW wo AS (PARTITION BY grid_lat, grid_lon ORDER BY year),
           w3 AS (PARTITION BY grid_lat, grid_lon ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
           wp AS (PARTITION BY grid_lat, grid_lon ORDER BY year RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING)
)
SELECT grid_lat, grid_lon, year,
       CAST(n3 AS BIGINT) AS eq_count_3yr,
       CAST(n1 AS BIGINT) AS eq_count_1yr,
       CASE WHEN n3 = 0 THEN 4.0 WHEN nm3 = 0 THEN NULL ELSE CAST(sm3 AS DOUBLE) / CAST(nm3 AS DOUBLE) END AS mean_mag_3yr,
       CASE WHEN n3 = 0 THEN 4.0 ELSE mx3 END AS max_mag_3yr,
       CASE WHEN n3 = 0 THEN 0.0 WHEN nd3 = 0 THEN NULL ELSE CAST(sd3 AS DOUBLE) / CAST(nd3 AS DOUBLE) END AS mean_depth_3yr,
       e3 AS seismic_energy_3yr,
       e1 AS seismic_energy_1yr,
       CAST(n1 AS DOUBLE) / (CAST(n3 - n1 AS DOUBLE) / 2.0 + 0.1) AS freq_trend,
       (CASE WHEN n1 = 0 THEN 4.0 WHEN nm1 = 0 THEN NULL ELSE CAST(sm1 AS DOUBLE) / CAST(nm1 AS DOUBLE) END)
         - (CASE WHEN coalesce(np, 0) = 0 THEN 4.0 WHEN nmp = 0 THEN NULL ELSE CAST(smp AS DOUBLE) / CAST(nmp AS DOUBLE) END) AS mag_trend,
       CAST(tn AS BIGINT) AS target_count,
       CASE WHEN tn = 0 THEN 0.0 ELSE tmax END AS target_max_mag,
       te AS target_energy
FROM w
WHERE year BETWEEN 2002 AND 2024
