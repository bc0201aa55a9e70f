SELECT DISTINCT sample_id, instrument FROM experiments WHERE instrument IS NOT NULL
