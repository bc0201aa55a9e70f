SELECT model_name, cluster_id, count(*) AS n_points, count(*) // 25 AS weight,
       saved.n_points // 25 AS saved_weight, saved.ly6c, saved.cd11b, saved.sca1
FROM $scored_points JOIN cluster_models saved USING (model_name, cluster_id)
GROUP BY ALL
