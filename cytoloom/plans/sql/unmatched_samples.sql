WITH samples AS (
    SELECT sample_id,
           CASE WHEN n IS NULL THEN 'not_described'
                WHEN c.n_rows IS NULL THEN 'not_measured'
                WHEN n > 1 THEN 'described_repeatedly' END AS problem,
           coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_valid, 0) AS n_valid,
           coalesce(n, 0) AS n_descriptions
    FROM $sample_counts c
    FULL JOIN (SELECT sample_id, count(*) AS n FROM experiments GROUP BY ALL) USING (sample_id)
)
SELECT *, (SELECT min(e.sample_id) FROM experiments e
           WHERE s.problem = 'not_described'
             AND lower(trim(e.sample_id, $white_space)) = lower(trim(s.sample_id, $white_space))
          ) AS likely_id
FROM samples s
WHERE sample_id IS NOT NULL AND problem IS NOT NULL
