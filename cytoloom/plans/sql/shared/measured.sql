-- Archived rows with the scatter gate's verdict and UTC times.
SELECT *,
       coalesce(fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000, false) AS is_valid,
       make_timestamp(epoch_us(acquired_at)) AS acquired_utc,
       make_timestamp(epoch_us(loaded_at)) AS loaded_utc
FROM measurements
