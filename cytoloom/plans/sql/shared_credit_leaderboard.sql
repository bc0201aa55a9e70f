WITH members AS (
    SELECT DISTINCT sample_id, $cleaned_name AS name
    FROM (SELECT sample_id, unnest(string_split(researchers, ';')) AS researcher FROM experiments)
    WHERE name <> ''
)
SELECT name AS researcher, count(*) AS n_samples, sum(n_valid)::BIGINT AS n_measurements,
       sum(n_valid / team_size) AS shared_credit
FROM (SELECT *, count(*) OVER (PARTITION BY sample_id) AS team_size FROM members)
JOIN $sample_counts USING (sample_id)
GROUP BY name
