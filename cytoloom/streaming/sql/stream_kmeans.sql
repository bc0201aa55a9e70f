WITH RECURSIVE monthly AS MATERIALIZED (
    SELECT strftime(loaded_utc, '%Y-%m') AS loaded_month,
           dense_rank() OVER (ORDER BY loaded_month) AS step, ly6c, cd11b, sca1
    FROM $points
),
history AS (
    SELECT 0::BIGINT AS step, NULL::VARCHAR AS loaded_month, cluster_id, n_points,
           0::DOUBLE AS weight, ly6c, cd11b, sca1
    FROM cluster_models WHERE model_name = 'baseline'
    UNION ALL
    SELECT a.step, a.loaded_month, h.cluster_id, count(*) FILTER (id = h.cluster_id) AS n,
           h.weight / 2 + n AS w,
           coalesce(((w - n) * h.ly6c + sum(a.ly6c) FILTER (id = h.cluster_id)) / w, h.ly6c),
           coalesce(((w - n) * h.cd11b + sum(a.cd11b) FILTER (id = h.cluster_id)) / w, h.cd11b),
           coalesce(((w - n) * h.sca1 + sum(a.sca1) FILTER (id = h.cluster_id)) / w, h.sca1)
    FROM (SELECT p.*, $by_distance[1].id AS id
          FROM monthly p
          JOIN (SELECT step + 1 AS step, list(history) AS centres FROM history GROUP BY ALL) m
              USING (step)) a,
         history h
    GROUP BY a.step, a.loaded_month, h.cluster_id, h.weight, h.ly6c, h.cd11b, h.sca1
)
SELECT * EXCLUDE (step) FROM history WHERE step > 0
