SELECT population, cluster_id, count(*) AS n_pairs
FROM manual_labels l
LEFT JOIN $baseline_points p
    ON p.event_id = l.event_id
   AND abs(epoch_us(loaded_at) - epoch_us(labelled_at)) <= 7 * 86400000000
WHERE population IS NOT NULL
GROUP BY ALL
