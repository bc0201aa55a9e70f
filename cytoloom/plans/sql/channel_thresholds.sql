WITH histogram AS (
    SELECT instrument, channel, floor(least(79, greatest(-32, value * 16)))::BIGINT AS bin,
           count(*) AS n
    FROM (SELECT instrument, unnest($channel_names) AS channel, unnest($channel_values) AS value
          FROM $measured JOIN $sample_instruments USING (sample_id) WHERE is_valid)
    WHERE isfinite(value)
    GROUP BY ALL
),
cuts AS (
    SELECT instrument, channel, (cut.bin + 1) / 16 AS threshold,
           sum(h.n)::BIGINT AS n_values, sum(h.n) FILTER (h.bin <= cut.bin) AS n_dim,
           sum(h.n * h.bin) FILTER (h.bin <= cut.bin) / n_dim AS dim_mean,
           sum(h.n * h.bin) / n_values AS mean, sum(h.n * h.bin * h.bin) / n_values AS mean_square
    FROM histogram cut JOIN histogram h USING (instrument, channel)
    GROUP BY instrument, channel, cut.bin
    HAVING n_dim < n_values
)
SELECT instrument, channel, n_values, threshold, (n_values - n_dim) / n_values AS bright_share,
       (dim_mean - mean) * (dim_mean - mean) * n_dim / (n_values - n_dim)
           / (mean_square - mean * mean) AS separation
FROM cuts
QUALIFY row_number() OVER (PARTITION BY instrument, channel ORDER BY separation DESC, threshold) = 1
