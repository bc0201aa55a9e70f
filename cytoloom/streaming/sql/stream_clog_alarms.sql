WITH events AS (
    SELECT * FROM $measured
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1
)
SELECT sample_id, first(event_id ORDER BY acquired_at, event_id) AS first_event_id,
       min(acquired_at) AS started_at, max(acquired_at) AS ended_at, count(*) AS n_events
FROM (SELECT *, count(*) FILTER (is_valid) OVER (
                    PARTITION BY sample_id ORDER BY acquired_at, event_id) AS n_valid_before
      FROM events
      WHERE sample_id IS NOT NULL AND acquired_at IS NOT NULL)
WHERE NOT is_valid
GROUP BY sample_id, n_valid_before
HAVING count(*) >= 5
