SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'header') AS n_header,
       count(*) FILTER (class = 'bad scatter') AS n_bad_scatter,
       count(*) FILTER (class = 'outside') AS n_outside_gate,
       count(*) FILTER (class = 'bad marker') AS n_bad_marker,
       count(*) FILTER (class = 'point') AS n_points,
       min(line_no) FILTER (class LIKE 'bad %') AS first_bad_line
FROM (SELECT *, CASE WHEN text = '' THEN 'blank'
                     WHEN is_header THEN 'header'
                     WHEN fsc_a IS NULL OR ssc_a IS NULL THEN 'bad scatter'
                     WHEN NOT is_valid THEN 'outside'
                     WHEN ly6c IS NULL OR cd11b IS NULL OR sca1 IS NULL THEN 'bad marker'
                     ELSE 'point' END AS class
      FROM $typed_lines)
GROUP BY file_name
