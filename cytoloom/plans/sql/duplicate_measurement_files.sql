SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed, file_name)
           AS original_file,
       len(content) AS n_lines
FROM (SELECT file_name, min(landed_at) AS landed,
             list(text ORDER BY line_no) FILTER (text <> '' AND NOT is_header) AS content
      FROM $typed_lines GROUP BY file_name)
WHERE len(content) > 0
QUALIFY file_name <> original_file
