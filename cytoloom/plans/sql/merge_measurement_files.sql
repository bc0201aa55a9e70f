SELECT coalesce(a.sample_id, d.sample_id) AS sample_id,
       CASE WHEN d.n_rows IS NULL THEN 'kept'
            WHEN a.n_rows IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome,
       coalesce(a.n_rows, 0) AS n_before,
       coalesce(d.n_rows, a.n_rows) AS n_after,
       coalesce(d.n_valid, a.n_valid) AS n_valid
FROM $sample_counts a
FULL JOIN (SELECT sample_id, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid
           FROM $load_measurement_files WHERE sample_id <> '' GROUP BY sample_id) d
    ON a.sample_id = d.sample_id
