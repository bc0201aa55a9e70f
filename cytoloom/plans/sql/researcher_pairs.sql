WITH members AS (SELECT *, count(*) OVER (PARTITION BY researcher) AS n FROM $team_members)
SELECT a.researcher AS researcher_a, b.researcher AS researcher_b, count(*) AS n_samples,
       coalesce(sum(n_valid), 0)::BIGINT AS n_measurements,
       count(*) / (max(a.n + b.n) - count(*)) AS overlap
FROM members a JOIN members b USING (sample_id) LEFT JOIN $sample_counts USING (sample_id)
WHERE a.researcher < b.researcher
GROUP BY ALL
