SELECT row_number() OVER (ORDER BY line_no) AS point_no, cluster_id, ly6c, cd11b,
       least(0, min(ly6c) OVER ()) AS x_low, greatest(2, max(ly6c) OVER ()) AS x_high,
       least(0, min(cd11b) OVER ()) AS y_low, greatest(2, max(cd11b) OVER ()) AS y_high
FROM $file_points
QUALIFY point_no % 25 = 0
