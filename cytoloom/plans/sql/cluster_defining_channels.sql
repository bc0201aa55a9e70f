WITH ranked AS (
    SELECT cluster_id, channel, count(*) OVER (PARTITION BY channel) AS n_all,
           rank() OVER (PARTITION BY channel ORDER BY value)
               + (count(*) OVER (PARTITION BY channel, value) - 1) / 2 AS mid_rank
    FROM (SELECT cluster_id, unnest($channel_names) AS channel, unnest($channel_values) AS value
          FROM $baseline_points)
    WHERE isfinite(value)
)
SELECT cluster_id, channel, count(*) AS n_values,
       (avg(mid_rank) - (n_values + 1) / 2) / nullif(max(n_all) - n_values, 0) AS auc
FROM ranked
GROUP BY cluster_id, channel
