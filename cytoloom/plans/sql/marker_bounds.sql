SELECT min(ly6c) AS ly6c_min, max(ly6c) AS ly6c_max,
       min(cd11b) AS cd11b_min, max(cd11b) AS cd11b_max,
       min(sca1) AS sca1_min, max(sca1) AS sca1_max
FROM $points
