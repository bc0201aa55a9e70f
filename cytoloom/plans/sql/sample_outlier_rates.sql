SELECT sample_id, count(*) AS n_points, count(*) FILTER (is_trimmed) AS n_trimmed,
       n_trimmed / n_points AS trimmed_share, avg(distance) AS mean_distance
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id
                                   ORDER BY distance, ly6c, cd11b, sca1, sample_id NULLS LAST)
                > count(*) OVER (PARTITION BY cluster_id) * 9 // 10 AS is_trimmed
      FROM $baseline_points)
GROUP BY sample_id
