SELECT *, mean_share / nullif(first_value(mean_share) OVER (
              PARTITION BY experiment, kind, cluster_id ORDER BY day_no), 0) AS fold_change
FROM (SELECT experiment, kind, day_no, cluster_id, count(*) AS n_samples,
             avg(point_share) AS mean_share
      FROM (SELECT DISTINCT sample_id, experiment, kind, try_cast(study_day AS BIGINT) AS day_no
            FROM experiments
            WHERE experiment IS NOT NULL AND kind IS NOT NULL
              AND regexp_full_match(study_day, '[0-9]{1,4}'))
      JOIN $sample_cluster_composition USING (sample_id)
      GROUP BY ALL)
