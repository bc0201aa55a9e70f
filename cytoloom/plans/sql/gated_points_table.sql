SELECT event_id, sample_id, coalesce(strftime(acquired_utc, '%Y-%m'), 'unknown') AS acquired_month,
       ly6c, cd11b, sca1
FROM $points
