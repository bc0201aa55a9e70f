WITH sheet AS (
    SELECT list_transform(arg_max(f, line_no), lambda x: nullif(x, '')) AS g
    FROM $sheet_lines WHERE len(f) = 8 AND f[1] <> '' GROUP BY f[1]
)
SELECT e.*, 'kept' AS outcome FROM experiments e ANTI JOIN sheet ON g[1] = e.sample_id
UNION ALL
SELECT g[1], g[2], g[3], g[4], g[5], g[6], g[7], g[8],
       CASE WHEN g[1] IN (SELECT sample_id FROM experiments) THEN 'replaced' ELSE 'inserted' END
FROM sheet
