-- Every point under every saved model.
SELECT * EXCLUDE (nearest), nearest.id AS cluster_id, sqrt(nearest.d) AS distance
FROM (SELECT p.*, m.model_name, $by_distance[1] AS nearest FROM $points p, $saved_models m)
