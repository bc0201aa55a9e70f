SELECT 'leaderboard' AS report, place, researcher AS label, n_measurements AS total,
       NULL::DOUBLE AS ly6c, NULL::DOUBLE AS cd11b, NULL::DOUBLE AS sca1
FROM $leaderboard_report
UNION ALL
SELECT report, row_number() OVER (PARTITION BY report ORDER BY cluster_id), cluster_id::VARCHAR,
       n_points, ly6c, cd11b, sca1
FROM (SELECT 'clusters' AS report, * FROM $cluster_report
      UNION ALL
      SELECT 'trimmed_clusters', * FROM $trimmed_cluster_report)
