SELECT instrument, cluster_id, count(*) AS n_points,
       avg(p.ly6c) AS ly6c, avg(p.cd11b) AS cd11b, avg(p.sca1) AS sca1,
       sqrt(avg(p.ly6c - c.ly6c) ** 2 + avg(p.cd11b - c.cd11b) ** 2 + avg(p.sca1 - c.sca1) ** 2)
           AS offset_distance
FROM $baseline_points p
JOIN $sample_instruments USING (sample_id)
JOIN cluster_models c USING (model_name, cluster_id)
GROUP BY ALL
