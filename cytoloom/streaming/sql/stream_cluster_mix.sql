SELECT window_start, cluster_id, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS point_share,
       avg(distance) AS mean_distance
FROM (SELECT *, to_timestamp(epoch(acquired_utc::DATE - n_days::INTEGER)) AS window_start
      FROM $baseline_points, range(7) offsets(n_days)
      WHERE acquired_at IS NOT NULL)
GROUP BY window_start, cluster_id
