SELECT event_id, sample_id, ranked[1].id AS cluster_id, sqrt(ranked[1].d) AS distance,
       ranked[2].id AS second_cluster_id, sqrt(ranked[2].d) AS second_distance
FROM (SELECT p.*, $by_distance AS ranked FROM $points p, $saved_models m WHERE model_name = 'fine')
