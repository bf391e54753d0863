-- Per cell (coordinates rounded half to even) and UTC year: rows, magnitude and depth sums with
-- their non-null counts, peak magnitude and energy 10^(1.5 mag) over non-null magnitudes.
-- uses: c=clean_catalog
SELECT CAST(round_even(latitude, 0) AS INTEGER) AS grid_lat,
       CAST(round_even(longitude, 0) AS INTEGER) AS grid_lon,
       year,
       count(*) AS events,
       sum(mag) AS mag_sum,
       count(mag) AS mag_n,
       max(mag) AS max_mag,
       sum(depth) AS depth_sum,
       count(depth) AS depth_n,
       coalesce(sum(pow(10.0, 1.5 * mag)), 0.0) AS energy
FROM c
GROUP BY 1, 2, 3
