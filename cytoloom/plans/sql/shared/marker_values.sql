SELECT sample_id, acquired_utc,
       unnest(['ly6c', 'cd11b', 'sca1']) AS marker, unnest([ly6c, cd11b, sca1]) AS value
FROM $points
