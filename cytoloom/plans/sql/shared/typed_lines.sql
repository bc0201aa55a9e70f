-- Every measurement line with its fields; what cannot be parsed is null.
SELECT file_name, line_no, landed_at, text, coalesce(f[2] = 'FSC-A', false) AS is_header,
       f[1] AS sample_id, i[2] AS fsc_a, i[3] AS ssc_a, d[12] AS ly6c, d[8] AS cd11b, d[7] AS sca1,
       i[2] BETWEEN 0 AND 150000 AND i[3] BETWEEN 0 AND 150000 AS is_valid
FROM (SELECT *, $integers AS i, $decimals AS d
      FROM (SELECT *, trim(line_text, $white_space) AS text, string_split(text, ',')[:12] AS f
            FROM measurement_lines))
