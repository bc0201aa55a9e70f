WITH current_rows AS (
    SELECT sample_id, is_valid FROM $measured
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
),
events AS (
    SELECT researcher, count(*) AS n FROM $listings JOIN current_rows USING (sample_id)
    WHERE is_valid GROUP BY researcher
)
SELECT researcher, coalesce(n, 0) AS n_events,
       row_number() OVER (ORDER BY n_events DESC, researcher) AS place,
       n_measurements AS n_rows, board.place AS place_by_rows
FROM $researcher_leaderboard board LEFT JOIN events USING (researcher)
