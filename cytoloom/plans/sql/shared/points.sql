-- Valid rows with finite markers, repeats included.
SELECT * FROM $measured
WHERE is_valid AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
