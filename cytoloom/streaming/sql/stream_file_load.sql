SELECT sample_id, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       count(*) FILTER (is_valid) AS n_valid
FROM $load_measurement_files
GROUP BY sample_id
