WITH RECURSIVE tree AS (
    SELECT gate_id, parent_id, gate_name AS gate_path, [gates] AS chain
    FROM gates WHERE parent_id IS NULL
    UNION ALL
    SELECT g.gate_id, g.parent_id, gate_path || '/' || g.gate_name, list_append(chain, g)
    FROM gates g JOIN tree ON g.parent_id = tree.gate_id
),
events AS (
    SELECT sample_id,
           map(['fsc_a', 'ssc_a'] || $channel_names,
               [fsc_a::DOUBLE, ssc_a::DOUBLE] || $channel_values) AS v
    FROM measurements WHERE sample_id IS NOT NULL
),
counts AS (
    SELECT sample_id, gate_id, parent_id, gate_path, count(*) AS n_rows,
           count(*) FILTER (len(chain) = len(list_filter(chain, lambda g:
               isfinite(v[g.x_channel]) AND isfinite(v[g.y_channel])
               AND coalesce(v[g.x_channel] >= g.x_low, true)
               AND coalesce(v[g.x_channel] <= g.x_high, true)
               AND coalesce(v[g.y_channel] >= g.y_low, true)
               AND coalesce(v[g.y_channel] <= g.y_high, true)))) AS n_events
    FROM events, tree
    GROUP BY sample_id, gate_id, parent_id, gate_path
)
SELECT c.sample_id, c.gate_id, c.gate_path, c.n_events,
       c.n_events / nullif(coalesce(p.n_events, c.n_rows), 0) AS parent_share
FROM counts c LEFT JOIN counts p ON p.sample_id = c.sample_id AND p.gate_id = c.parent_id
