-- Baseline points with their place by distance and their cluster's size.
SELECT *,
       row_number() OVER (PARTITION BY cluster_id
                          ORDER BY distance, ly6c, cd11b, sca1, event_id) AS place,
       count(*) OVER (PARTITION BY cluster_id) AS n
FROM $baseline_points
