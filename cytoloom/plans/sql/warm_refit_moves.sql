WITH fit_points AS MATERIALIZED (
    SELECT 1 AS fit, cluster_id AS old_cluster_id, ly6c, cd11b, sca1 FROM $trim_outliers
),
fit_start AS (SELECT 1 AS fit, 10 AS steps, * FROM cluster_models WHERE model_name = 'baseline')
SELECT old_cluster_id, nearest.id AS new_cluster_id, count(*) AS n_points,
       centre.ly6c AS ly6c, centre.cd11b AS cd11b, centre.sca1 AS sca1
FROM $lloyd_assignment
GROUP BY ALL
