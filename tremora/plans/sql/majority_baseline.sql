-- Always predict the most frequent training label (ties alphabetical) on the test years.
-- uses: l=label_panel
WITH top AS (
    SELECT risk_label FROM l WHERE year < 2019 AND risk_label IS NOT NULL
    GROUP BY risk_label ORDER BY count(*) DESC, risk_label LIMIT 1
)
SELECT l.grid_lat, l.grid_lon, l.year, l.risk_label, top.risk_label AS predicted_risk_label
FROM l CROSS JOIN top
WHERE l.year >= 2019
