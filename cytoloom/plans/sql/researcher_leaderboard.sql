SELECT researcher, sum(n_valid)::BIGINT AS n_measurements,
       row_number() OVER (ORDER BY n_measurements DESC, researcher) AS place
FROM $listings JOIN $sample_counts USING (sample_id)
GROUP BY researcher
