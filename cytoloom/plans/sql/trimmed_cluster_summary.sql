WITH fit_points AS MATERIALIZED (
    SELECT 1 AS fit, r.ly6c, r.cd11b, r.sca1
    FROM $ranked_points r JOIN cluster_models saved USING (model_name, cluster_id)
    WHERE place <= saved.n_points * 9 // 10
),
fit_start AS (SELECT 1 AS fit, 10 AS steps, * FROM start_centres WHERE start_name = 'refit')
SELECT cluster_id, n_points, ly6c, cd11b, sca1 FROM $lloyd_summary
