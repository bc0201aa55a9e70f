SELECT event_id, sample_id, fsc_a, ssc_a, ly6c, cd11b, sca1, loaded_at, is_valid
FROM $measured
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
