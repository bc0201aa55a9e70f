SELECT * EXCLUDE (error),
       CASE WHEN error >= 0.000001 THEN (mean_infected - mean_control) / error END AS t_value
FROM (SELECT experiment, cluster_id,
             count(*) FILTER (arm = 'infected') AS n_infected,
             count(*) FILTER (arm = 'control') AS n_control,
             avg(point_share) FILTER (arm = 'infected') AS mean_infected,
             avg(point_share) FILTER (arm = 'control') AS mean_control,
             sqrt(var_samp(point_share) FILTER (arm = 'infected') / n_infected
                  + var_samp(point_share) FILTER (arm = 'control') / n_control) AS error
      FROM (SELECT sample_id, experiment, min(kind) AS arm FROM experiments
            WHERE experiment IS NOT NULL AND kind IN ('infected', 'control')
            GROUP BY ALL HAVING count(DISTINCT kind) = 1)
      JOIN $sample_cluster_composition USING (sample_id)
      GROUP BY experiment, cluster_id)
WHERE n_infected >= 2 AND n_control >= 2
