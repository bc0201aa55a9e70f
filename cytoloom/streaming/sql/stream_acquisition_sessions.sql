SELECT sample_id, min(acquired_at) AS started_at, max(acquired_at) AS ended_at,
       count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sample_id ORDER BY acquired_at) AS run
      FROM (SELECT *, acquired_utc - INTERVAL 60 SECONDS > lag(acquired_utc) OVER (
                          PARTITION BY sample_id ORDER BY acquired_at) AS is_new
            FROM $measured
            WHERE sample_id IS NOT NULL AND acquired_at IS NOT NULL))
GROUP BY sample_id, run
