SELECT cluster_id, channel, count(*) AS n_values, avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75
FROM (SELECT cluster_id, unnest($channel_names) AS channel, unnest($channel_values) AS value
      FROM $baseline_points)
WHERE isfinite(value)
GROUP BY ALL
