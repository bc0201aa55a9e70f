WITH clusters AS (
    SELECT model_name, cluster_id, [c.ly6c, c.cd11b, c.sca1] AS centre, count(*) AS n,
           sum(distance * distance) AS sse, avg(distance) AS spread
    FROM $scored_points JOIN cluster_models c USING (model_name, cluster_id)
    GROUP BY ALL
)
SELECT model_name, count(*) AS n_clusters, sum(sse) AS sse,
       sum(n * spread) / sum(n) AS mean_distance, avg(worst) AS davies_bouldin
FROM (SELECT *, (SELECT max((a.spread + b.spread) / list_distance(a.centre, b.centre))
                 FROM clusters b
                 WHERE b.model_name = a.model_name AND b.cluster_id <> a.cluster_id) AS worst
      FROM clusters a)
GROUP BY model_name
