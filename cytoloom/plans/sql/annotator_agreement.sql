WITH opinions AS (
    SELECT event_id, annotator, first(population ORDER BY labelled_at DESC, population) AS label
    FROM manual_labels
    WHERE population IS NOT NULL AND annotator IS NOT NULL
    GROUP BY event_id, annotator
)
SELECT own.annotator, count(DISTINCT own.event_id) AS n_events,
       count(other.label) AS n_second_opinions,
       count(*) FILTER (other.label = own.label) AS n_agreeing,
       n_agreeing / nullif(n_second_opinions, 0) AS agreement
FROM opinions own
LEFT JOIN opinions other ON other.event_id = own.event_id AND other.annotator <> own.annotator
GROUP BY own.annotator
