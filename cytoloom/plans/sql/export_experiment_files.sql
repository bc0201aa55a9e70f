SELECT experiment, sample_id, fsc_a, ssc_a,
       if(isfinite(ch3), ch3, NULL) AS ch3, if(isfinite(ch4), ch4, NULL) AS ch4,
       if(isfinite(ch5), ch5, NULL) AS ch5, if(isfinite(sca1), sca1, NULL) AS sca1,
       if(isfinite(cd11b), cd11b, NULL) AS cd11b, if(isfinite(ch8), ch8, NULL) AS ch8,
       if(isfinite(ch9), ch9, NULL) AS ch9, if(isfinite(ch10), ch10, NULL) AS ch10,
       if(isfinite(ly6c), ly6c, NULL) AS ly6c
FROM (FROM measurements QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1)
JOIN (SELECT DISTINCT sample_id, experiment FROM experiments) USING (sample_id)
WHERE experiment IS NOT NULL AND fsc_a IS NOT NULL AND ssc_a IS NOT NULL
  AND NOT regexp_matches(sample_id, '[,\r\n]')
