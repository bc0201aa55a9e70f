WITH starts AS (SELECT start_name AS fit, count(*) AS k FROM start_centres GROUP BY start_name),
fit_points AS MATERIALIZED (SELECT fit, ly6c, cd11b, sca1 FROM $points, starts),
fit_start AS (SELECT start_name AS fit, 10 AS steps, * FROM start_centres)
SELECT *, sse <= 1.000001 * min(sse) OVER (PARTITION BY k) AS is_best
FROM (SELECT fit AS start_name, k, count(*) AS n_clusters, min(n_points) AS smallest_size,
             sum(sse) AS sse
      FROM $lloyd_summary JOIN starts USING (fit)
      GROUP BY ALL)
