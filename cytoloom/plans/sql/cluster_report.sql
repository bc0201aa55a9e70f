WITH fit_points AS MATERIALIZED (SELECT 1 AS fit, * FROM $line_points),
fit_start AS (SELECT 1 AS fit, 10 AS steps, * FROM start_centres WHERE start_name = 'first')
SELECT cluster_id, n_points, ly6c, cd11b, sca1 FROM $lloyd_summary
