SELECT sample_id, marker, count(*) AS n_points, min(value) AS min_value, max(value) AS max_value,
       min(middle) AS median_value, median(abs(value - middle)) AS mad
FROM (SELECT *, median(value) OVER (PARTITION BY sample_id, marker) AS middle FROM $marker_values)
WHERE sample_id IS NOT NULL
GROUP BY ALL
