WITH mixes AS (
    SELECT sample_id, list(point_share ORDER BY cluster_id) AS shares
    FROM $sample_cluster_composition GROUP BY sample_id
)
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id) AS place,
       neighbour_id, distance
FROM (SELECT a.sample_id, b.sample_id AS neighbour_id,
             round(list_distance(a.shares, b.shares), 9) AS distance
      FROM mixes a JOIN mixes b ON a.sample_id <> b.sample_id)
QUALIFY place <= 5
