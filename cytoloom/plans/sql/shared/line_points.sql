SELECT ly6c, cd11b, sca1 FROM $load_measurement_files
WHERE is_valid AND ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL
