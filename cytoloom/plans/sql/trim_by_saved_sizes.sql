SELECT cluster_id, quota, count(place) AS n_assigned,
       count(*) FILTER (place <= quota) AS n_kept,
       max(distance) FILTER (place <= quota) AS cutoff,
       avg(ly6c) FILTER (place <= quota) AS ly6c,
       avg(cd11b) FILTER (place <= quota) AS cd11b,
       avg(sca1) FILTER (place <= quota) AS sca1
FROM (SELECT cluster_id, n_points * 9 // 10 AS quota
      FROM cluster_models WHERE model_name = 'baseline')
LEFT JOIN $ranked_points USING (cluster_id)
GROUP BY cluster_id, quota
