SELECT file_name, line_no, sample_id, fsc_a, ssc_a, ly6c, cd11b, sca1, is_valid
FROM $typed_lines
WHERE fsc_a IS NOT NULL AND ssc_a IS NOT NULL
