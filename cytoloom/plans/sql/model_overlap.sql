WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS point_no, * FROM $points),
pairs AS (
    SELECT baseline_id, revised_id, count(*) AS n_points,
           sum(count(*)) OVER (PARTITION BY baseline_id) AS n_baseline,
           sum(count(*)) OVER (PARTITION BY revised_id) AS n_revised
    FROM (SELECT max($by_distance[1].id) FILTER (model_name = 'baseline') AS baseline_id,
                 max($by_distance[1].id) FILTER (model_name = 'revised') AS revised_id
          FROM numbered p, $saved_models m
          WHERE model_name IN ('baseline', 'revised')
          GROUP BY point_no)
    GROUP BY baseline_id, revised_id
),
agreement AS (
    SELECT sum(n_points * (n_points - 1)) AS in_both,
           sum(n_points * (n_baseline - 1)) AS in_baseline,
           sum(n_points * (n_revised - 1)) AS in_revised,
           in_baseline * in_revised / nullif(sum(n_points) * (sum(n_points) - 1), 0) AS by_chance
    FROM pairs
)
SELECT baseline_id, revised_id, n_points, n_points / (n_baseline + n_revised - n_points) AS jaccard,
       row_number() OVER (PARTITION BY baseline_id ORDER BY n_points DESC, revised_id) = 1
           AS is_best_match,
       coalesce((in_both - by_chance) / nullif((in_baseline + in_revised) / 2 - by_chance, 0), 1)
           AS adjusted_rand
FROM pairs, agreement
