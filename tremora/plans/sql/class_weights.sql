-- Balanced weight n / (k * rows) per class among labeled training rows (pivot years before 2019).
-- uses: l=label_panel
WITH t AS (SELECT risk_label FROM l WHERE year < 2019 AND risk_label IS NOT NULL),
     g AS (SELECT risk_label, count(*) AS rows FROM t GROUP BY risk_label)
SELECT risk_label, CAST(rows AS BIGINT) AS rows,
       (SELECT count(*) FROM t) / ((SELECT count(*) FROM g) * rows)::DOUBLE AS weight
FROM g
