SELECT event_id, cluster_id, ly6c, cd11b, sca1, distance
FROM $ranked_points
WHERE place <= n * 9 // 10
