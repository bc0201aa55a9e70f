SELECT cluster_id, 1::BIGINT AS n_points, ly6c, cd11b, sca1 FROM $baseline_points
