SELECT line_no, len(f) AS n_fields, g[1] AS sample_id, g[2] AS sample_date, g[3] AS experiment,
       g[4] AS study_day, g[5] AS subject, g[6] AS kind, g[7] AS instrument,
       string_split(trim(g[8], $white_space), '; ') AS researchers
FROM (SELECT *, CASE WHEN len(f) = 8 THEN f END AS g FROM $sheet_lines)
