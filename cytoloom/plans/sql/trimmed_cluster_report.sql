WITH survivors AS MATERIALIZED (
    WITH fit_points AS MATERIALIZED (SELECT 1 AS fit, * FROM $line_points),
    fit_start AS (SELECT 1 AS fit, 10 AS steps, * FROM start_centres WHERE start_name = 'first')
    SELECT fit, ly6c, cd11b, sca1 FROM $lloyd_assignment
    QUALIFY row_number() OVER (PARTITION BY nearest.id ORDER BY sqrt(nearest.d), ly6c, cd11b, sca1)
            <= count(*) OVER (PARTITION BY nearest.id) * 9 // 10
),
fit_points AS (SELECT * FROM survivors),
fit_start AS (SELECT 1 AS fit, 10 AS steps, * FROM start_centres WHERE start_name = 'refit')
SELECT cluster_id, n_points, ly6c, cd11b, sca1 FROM $lloyd_summary
