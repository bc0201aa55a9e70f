SELECT model_name, cluster_id, label AS population,
       sum(n) OVER (PARTITION BY model_name, cluster_id)::BIGINT AS n_labelled,
       n AS n_agreeing,
       n / n_labelled AS purity,
       n / sum(n) OVER (PARTITION BY model_name, label) AS recall,
       2 / (1 / purity + 1 / recall) AS f1
FROM (SELECT model_name, $by_distance[1].id AS cluster_id, label, count(*) AS n
      FROM $cells p JOIN $event_labels USING (event_id), $saved_models m
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY model_name, cluster_id ORDER BY n DESC, label) = 1
