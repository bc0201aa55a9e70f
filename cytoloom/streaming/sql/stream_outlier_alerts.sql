WITH cutoffs AS (
    SELECT cluster_id, list(distance ORDER BY distance)[nullif(count(*) * 9 // 10, 0)] AS cutoff
    FROM $baseline_points
    WHERE loaded_utc < TIMESTAMP '2025-03-01'
    GROUP BY cluster_id
)
SELECT event_id, sample_id, loaded_at, cluster_id, distance, cutoff
FROM $baseline_points LEFT JOIN cutoffs USING (cluster_id)
WHERE loaded_utc >= TIMESTAMP '2025-03-01' AND (cutoff IS NULL OR distance > cutoff)
