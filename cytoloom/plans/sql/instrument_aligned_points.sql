WITH known AS (
    SELECT sample_id, min(instrument) AS instrument FROM $sample_instruments
    GROUP BY sample_id HAVING count(*) = 1
)
SELECT event_id, sample_id, instrument, cluster_id,
       ly6c + if(instrument IS NULL, 0, avg(ly6c) OVER pool - avg(ly6c) OVER own) AS ly6c,
       cd11b + if(instrument IS NULL, 0, avg(cd11b) OVER pool - avg(cd11b) OVER own) AS cd11b,
       sca1 + if(instrument IS NULL, 0, avg(sca1) OVER pool - avg(sca1) OVER own) AS sca1
FROM $baseline_points LEFT JOIN known USING (sample_id)
WINDOW pool AS (PARTITION BY cluster_id), own AS (PARTITION BY cluster_id, instrument)
