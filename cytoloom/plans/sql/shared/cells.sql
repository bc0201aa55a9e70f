-- Each event's latest row, if it is a point.
SELECT *
FROM (SELECT * FROM $measured
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1)
WHERE is_valid AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)
