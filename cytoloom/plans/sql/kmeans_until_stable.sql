WITH fit_points AS MATERIALIZED (SELECT 1 AS fit, ly6c, cd11b, sca1 FROM $points),
fit_start AS (SELECT 1 AS fit, 50 AS steps, * FROM cluster_models WHERE model_name = 'baseline'),
models AS (
    SELECT round_no, list(h ORDER BY cluster_id) AS centres,
           list([ly6c, cd11b, sca1] ORDER BY cluster_id) AS after,
           lag(after) OVER (ORDER BY round_no) AS before
    FROM $lloyd_history h GROUP BY round_no
),
last_model AS (
    SELECT *, len(after) = len(before) AND list_bool_and(list_transform(
                  after, lambda centre, i: list_distance(centre, before[i]) <= 0.0001)) AS converged
    FROM models
    WHERE converged OR round_no = 50
    ORDER BY round_no LIMIT 1
)
SELECT cluster_id, count(*) AS n_points, after[cluster_id][1] AS ly6c,
       after[cluster_id][2] AS cd11b, after[cluster_id][3] AS sca1, round_no AS n_rounds, converged
FROM (SELECT m.*, $by_distance[1].id AS cluster_id FROM fit_points p, last_model m)
GROUP BY ALL
