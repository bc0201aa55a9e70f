SELECT row_number() OVER (ORDER BY line_no) AS point_no, cluster_id, ly6c, cd11b, sca1,
       min(ly6c) OVER () AS ly6c_min, max(ly6c) OVER () AS ly6c_max,
       min(cd11b) OVER () AS cd11b_min, max(cd11b) OVER () AS cd11b_max,
       min(sca1) OVER () AS sca1_min, max(sca1) OVER () AS sca1_max
FROM $file_points
WHERE sca1 IS NOT NULL
QUALIFY point_no % 25 = 1
