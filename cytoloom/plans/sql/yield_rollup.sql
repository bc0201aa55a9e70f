SELECT depth, instrument, experiment, kind, count(*) AS n_samples,
       sum(n_rows)::BIGINT AS n_rows, sum(n_valid)::BIGINT AS n_valid
FROM (SELECT DISTINCT sample_id, depth,
             CASE WHEN depth >= 1 THEN instrument END AS instrument,
             CASE WHEN depth >= 2 THEN experiment END AS experiment,
             CASE WHEN depth >= 3 THEN kind END AS kind
      FROM experiments, range(4) levels(depth))
JOIN $sample_counts USING (sample_id)
GROUP BY ALL
