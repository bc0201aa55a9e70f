WITH RECURSIVE members AS MATERIALIZED $team_members,
links AS MATERIALIZED (
    SELECT DISTINCT a.researcher, b.researcher AS other
    FROM members a JOIN members b USING (sample_id)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.researcher, links.other FROM reach JOIN links ON links.researcher = reach.other
),
grouped AS (
    SELECT researcher, min(other) AS group_name, count(*) AS n_members FROM reach GROUP BY ALL
)
SELECT * FROM grouped
JOIN (SELECT group_name, count(*) AS n_samples,
             coalesce(sum(n_valid), 0)::BIGINT AS n_measurements
      FROM (SELECT DISTINCT group_name, sample_id FROM members JOIN grouped USING (researcher))
      LEFT JOIN $sample_counts USING (sample_id)
      GROUP BY group_name) USING (group_name)
