SELECT plane, cluster_id,
       greatest(-32, least(79, floor(x * 16)))::BIGINT AS x_bin,
       greatest(-32, least(79, floor(y * 16)))::BIGINT AS y_bin,
       count(*) AS n_points
FROM (SELECT cluster_id, unnest(['ly6c_cd11b', 'ly6c_sca1', 'cd11b_sca1']) AS plane,
             unnest([ly6c, ly6c, cd11b]) AS x, unnest([cd11b, sca1, sca1]) AS y
      FROM $baseline_points)
GROUP BY ALL
