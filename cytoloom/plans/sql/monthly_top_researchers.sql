SELECT instrument, acquired_month,
       row_number() OVER (PARTITION BY instrument, acquired_month
                          ORDER BY n_measurements DESC, researcher) AS place,
       researcher, n_measurements
FROM (SELECT instrument, strftime(acquired_utc, '%Y-%m') AS acquired_month, researcher,
             count(*) AS n_measurements
      FROM $listings JOIN $measured USING (sample_id)
      WHERE is_valid AND instrument IS NOT NULL AND acquired_at IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 3
