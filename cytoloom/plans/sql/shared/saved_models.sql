SELECT model_name, list(cluster_models) AS centres FROM cluster_models GROUP BY model_name
