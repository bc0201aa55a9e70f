SELECT instrument, to_timestamp(epoch(date_trunc('hour', acquired_utc))) AS hour_start,
       count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid, n_valid / n_rows AS valid_share
FROM $measured JOIN $sample_instruments USING (sample_id)
WHERE loaded_utc <= acquired_utc + INTERVAL 24 HOURS
GROUP BY instrument, hour_start
