-- The experiments sheet split into the list f, without blank lines and headers.
SELECT line_no, string_split(trim(line_text, $white_space), ',') AS f
FROM experiment_lines
WHERE f <> [''] AND f[1] <> 'sample'
