SELECT fit, nearest.id AS cluster_id, count(*) AS n_points,
       centre.ly6c AS ly6c, centre.cd11b AS cd11b, centre.sca1 AS sca1, sum(nearest.d) AS sse
FROM $lloyd_assignment
GROUP BY ALL
