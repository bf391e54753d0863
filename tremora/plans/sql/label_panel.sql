-- Labeled panel: next-year score and Low / Medium / High by the score's p50 and p85 over all rows.
-- uses: panel=build_panel
WITH scored AS (
    SELECT p.*,
           CASE WHEN target_count = 0 THEN 0.0 ELSE log10(CAST(target_count AS DOUBLE) + 1.0) + 2.0 * target_max_mag END AS target_hrs
    FROM panel p
), th AS (
    SELECT quantile_cont(target_hrs, 0.5) AS p50, quantile_cont(target_hrs, 0.85) AS p85 FROM scored
)
SELECT scored.*,
       CASE WHEN target_hrs IS NULL THEN NULL
            WHEN target_hrs <= th.p50 THEN 'Low'
            WHEN target_hrs <= th.p85 THEN 'Medium'
            ELSE 'High' END AS risk_label
FROM scored CROSS JOIN th
