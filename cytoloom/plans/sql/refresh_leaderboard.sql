SELECT * FROM $researcher_leaderboard
LEFT JOIN (SELECT researcher, count(*) FILTER (is_valid) AS old_n_measurements,
                  row_number() OVER (ORDER BY old_n_measurements DESC, researcher) AS old_place
           FROM $listings JOIN $measured USING (sample_id)
           WHERE loaded_utc < TIMESTAMP '2025-05-01'
           GROUP BY researcher) USING (researcher)
