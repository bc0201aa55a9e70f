SELECT sample_id, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid
FROM $measured
GROUP BY sample_id
