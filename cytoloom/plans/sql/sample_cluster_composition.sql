WITH counts AS (
    SELECT sample_id, cluster_id, count(*) AS n FROM $baseline_points
    WHERE sample_id IS NOT NULL GROUP BY ALL
)
SELECT sample_id, cluster_id, coalesce(n, 0) AS n_points,
       n_points / sum(n) OVER (PARTITION BY sample_id) AS point_share,
       point_share / (sum(n) OVER (PARTITION BY cluster_id) / sum(n) OVER ()) AS enrichment
FROM (SELECT DISTINCT sample_id FROM counts)
CROSS JOIN (SELECT cluster_id FROM cluster_models WHERE model_name = 'baseline')
LEFT JOIN counts USING (sample_id, cluster_id)
