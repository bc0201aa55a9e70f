SELECT cluster_id, keep_percent, count(kept) AS n_kept, max(kept) AS cutoff,
       sum(kept * kept) AS sse
FROM (SELECT cluster_id, keep_percent::BIGINT AS keep_percent,
             CASE WHEN place <= n * keep_percent // 100 THEN distance END AS kept
      FROM $ranked_points, unnest([50, 80, 90, 95, 99, 100]) percents(keep_percent))
GROUP BY ALL
