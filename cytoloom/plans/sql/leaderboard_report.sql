SELECT researcher, count(*) FILTER (is_valid) AS n_measurements,
       row_number() OVER (ORDER BY n_measurements DESC, researcher) AS place
FROM (SELECT f[1] AS sample_id, unnest(string_split(trim(f[8], $white_space), '; ')) AS researcher
      FROM $sheet_lines WHERE len(f) = 8)
JOIN $load_measurement_files USING (sample_id)
GROUP BY researcher
