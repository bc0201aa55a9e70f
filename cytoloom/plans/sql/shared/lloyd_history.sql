-- The centres after each k-means step of fit_points from fit_start, separately for each fit.
WITH RECURSIVE history AS (
    SELECT fit, steps, 0::BIGINT AS round_no, cluster_id, NULL::BIGINT AS n_points,
           ly6c, cd11b, sca1, NULL::DOUBLE AS sse
    FROM fit_start
    UNION ALL
    SELECT fit, steps, round_no + 1, row_number() OVER (PARTITION BY fit ORDER BY nearest.id),
           count(*), avg(ly6c), avg(cd11b), avg(sca1), sum(nearest.d)
    FROM (SELECT p.*, m.steps, m.round_no, $by_distance[1] AS nearest
          FROM fit_points p
          JOIN (SELECT fit, steps, round_no, list(history) AS centres
                FROM history WHERE round_no < steps GROUP BY ALL) m USING (fit))
    GROUP BY fit, steps, round_no, nearest.id
)
SELECT * FROM history
