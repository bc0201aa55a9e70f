WITH daily AS (
    SELECT instrument, acquired_utc::DATE AS acquired_date, marker, count(*) AS n_points,
           avg(value) AS day_mean
    FROM $marker_values JOIN $sample_instruments USING (sample_id)
    WHERE acquired_utc IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(abs(day_mean - trailing_mean) > 0.25, false) AS is_jump
FROM (SELECT *, (SELECT sum(b.n_points * b.day_mean) / sum(b.n_points) FROM daily b
                 WHERE b.instrument = a.instrument AND b.marker = a.marker
                   AND a.acquired_date - b.acquired_date BETWEEN 1 AND 14) AS trailing_mean
      FROM daily a)
