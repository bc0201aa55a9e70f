-- fit_points assigned once more after the last step, each with its final centre.
WITH fitted AS MATERIALIZED (SELECT * FROM $lloyd_history WHERE round_no = steps)
SELECT a.*, fitted AS centre
FROM (SELECT p.*, $by_distance[1] AS nearest
      FROM fit_points p
      JOIN (SELECT fit, list(fitted) AS centres FROM fitted GROUP BY fit) m USING (fit)) a
JOIN fitted ON fitted.fit = a.fit AND fitted.cluster_id = a.nearest.id
