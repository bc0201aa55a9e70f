WITH fit_points AS MATERIALIZED (
    SELECT experiment AS fit, ly6c, cd11b, sca1
    FROM $points
    JOIN (SELECT DISTINCT sample_id, experiment FROM experiments) USING (sample_id)
    WHERE experiment IS NOT NULL
),
fit_start AS (
    SELECT 10 AS steps, * FROM (SELECT DISTINCT fit FROM fit_points), start_centres
    WHERE start_name = 'first'
)
SELECT fit AS experiment, cluster_id, n_points, ly6c, cd11b, sca1 FROM $lloyd_summary
