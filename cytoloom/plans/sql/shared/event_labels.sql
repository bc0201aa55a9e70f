-- Each event's latest decided opinion.
SELECT event_id, first(population ORDER BY labelled_at DESC, population) AS label
FROM manual_labels
WHERE population IS NOT NULL
GROUP BY event_id
