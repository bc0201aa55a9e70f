SELECT cluster_id, count(*) AS n_points, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1,
       sum(distance * distance) AS sse
FROM $baseline_points
GROUP BY cluster_id
