SELECT DISTINCT sample_id, researcher FROM $listings
WHERE sample_id IS NOT NULL AND researcher <> ''
