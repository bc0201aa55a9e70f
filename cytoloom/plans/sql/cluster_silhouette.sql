-- The squared distances from x to n points sum to n |x|^2 - 2 x . (their sum) + their squares.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS point_no, cluster_id, [ly6c, cd11b, sca1] AS x
    FROM $baseline_points
),
clusters AS (
    SELECT cluster_id AS other, count(*) AS n, [sum(x[1]), sum(x[2]), sum(x[3])] AS total,
           sum(list_dot_product(x, x)) AS squares
    FROM numbered GROUP BY cluster_id
),
scores AS (
    SELECT cluster_id,
           min(summed / nullif(n - 1, 0)) FILTER (other = cluster_id) AS a,
           min(summed / n) FILTER (other <> cluster_id) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM (SELECT *, n * list_dot_product(x, x) - 2 * list_dot_product(x, total) + squares AS summed
          FROM numbered, clusters)
    GROUP BY point_no, cluster_id
)
SELECT cluster_id, count(*) AS n_points, avg(silhouette) AS mean_silhouette,
       count(*) FILTER (silhouette < 0) AS n_negative
FROM scores
GROUP BY cluster_id
