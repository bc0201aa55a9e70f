-- The lines of the point file that begin with two integers and two finite numbers.
SELECT line_no, i[1] AS cluster_id, d[3] AS ly6c, d[4] AS cd11b, d[5] AS sca1
FROM (SELECT line_no, $integers AS i, $decimals AS d
      FROM (SELECT line_no, string_split(trim(line_text, $white_space), chr(9)) AS f
            FROM point_lines))
WHERE i[1] IS NOT NULL AND i[2] IS NOT NULL AND d[3] IS NOT NULL AND d[4] IS NOT NULL
