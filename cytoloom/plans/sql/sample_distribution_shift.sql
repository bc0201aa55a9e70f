-- Every sample's step function is compared with the pool's at every value of the pool.
WITH counts AS (SELECT sample_id, marker, value, count(*) AS n FROM $marker_values GROUP BY ALL),
pool AS (
    SELECT DISTINCT marker, value, cume_dist() OVER (PARTITION BY marker ORDER BY value) AS share
    FROM $marker_values
),
samples AS (
    SELECT sample_id, marker, sum(n)::BIGINT AS n_points FROM counts
    WHERE sample_id IS NOT NULL GROUP BY ALL
)
SELECT sample_id, marker, n_points, max(abs(n_below / n_points - share)) AS ks_distance
FROM (SELECT *, sum(coalesce(n, 0)) OVER (PARTITION BY sample_id, marker ORDER BY value) AS n_below
      FROM samples JOIN pool USING (marker) LEFT JOIN counts USING (sample_id, marker, value))
GROUP BY ALL
