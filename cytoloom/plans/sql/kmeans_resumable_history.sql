WITH fit_points AS MATERIALIZED (SELECT 1 AS fit, ly6c, cd11b, sca1 FROM $points),
fit_start AS (SELECT 1 AS fit, 10 AS steps, * FROM start_centres WHERE start_name = 'first')
SELECT * EXCLUDE (fit, steps) FROM $lloyd_history WHERE round_no > 0
