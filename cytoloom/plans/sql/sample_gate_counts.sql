SELECT sample_id, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (fsc_a IS NULL OR ssc_a IS NULL) AS n_missing,
       count(ssc_a) FILTER (fsc_a < 0) AS n_fsc_low,
       count(ssc_a) FILTER (fsc_a > 150000) AS n_fsc_high,
       count(*) FILTER (fsc_a BETWEEN 0 AND 150000 AND ssc_a < 0) AS n_ssc_low,
       count(*) FILTER (fsc_a BETWEEN 0 AND 150000 AND ssc_a > 150000) AS n_ssc_high,
       n_valid / n_rows AS valid_share
FROM $measured
GROUP BY sample_id
