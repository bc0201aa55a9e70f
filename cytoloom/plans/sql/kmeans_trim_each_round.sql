WITH RECURSIVE fit_points AS MATERIALIZED (SELECT ly6c, cd11b, sca1 FROM $points),
history AS (
    SELECT 0 AS step, cluster_id, n_points, n_points AS n_kept, ly6c, cd11b, sca1
    FROM cluster_models WHERE model_name = 'baseline'
    UNION ALL
    SELECT step + 1, row_number() OVER (ORDER BY id), n, count(*), avg(ly6c), avg(cd11b), avg(sca1)
    FROM (SELECT *, nearest.id AS id, count(*) OVER (PARTITION BY nearest.id) AS n,
                 row_number() OVER (PARTITION BY nearest.id
                                    ORDER BY sqrt(nearest.d), ly6c, cd11b, sca1) AS place
          FROM (SELECT p.*, m.step, $by_distance[1] AS nearest
                FROM fit_points p,
                     (SELECT step, list(history) AS centres
                      FROM history WHERE step < 10 GROUP BY step) m))
    WHERE place <= n * 9 // 10
    GROUP BY step, id, n
)
SELECT * EXCLUDE (step) FROM history WHERE step = 10
