-- Chronological split of labeled panel rows at pivot year 2019.
-- uses: l=label_panel
SELECT grid_lat, grid_lon, year, CASE WHEN year < 2019 THEN 'train' ELSE 'test' END AS split, risk_label
FROM l
