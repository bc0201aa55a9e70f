SELECT event_id, sample_id, fsc_a, ssc_a, ch3, ch4, ch5, sca1, cd11b, ch8, ch9, ch10, ly6c
FROM $measured
WHERE is_valid
