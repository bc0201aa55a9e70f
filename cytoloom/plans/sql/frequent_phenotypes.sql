WITH states AS (
    SELECT sample_id, count(*) AS n,
           list_transform([ch3, ch4, ch5, sca1, cd11b, ch8, ch9, ch10, ly6c], lambda x, i:
               ['ch3', 'ch4', 'ch5', 'sca1', 'cd11b', 'ch8', 'ch9', 'ch10', 'ly6c'][i]
               || if(isfinite(x), if(x > 1, '+', '-'), NULL)) AS words
    FROM $cells GROUP BY sample_id, words),
met AS (
    SELECT words, list_filter(words, lambda w, i: (chosen >> (i - 1)) & 1 = 1) AS named
    FROM (SELECT DISTINCT words FROM states), range(1, 512) subsets(chosen))
SELECT array_to_string(named, ' ') AS phenotype, len(named) AS n_channels, sum(n)::BIGINT AS n_cells,
       sum(n) / (SELECT sum(n) FROM states) AS cell_share, count(DISTINCT sample_id) AS n_samples
FROM states JOIN met USING (words) WHERE list_count(named) = len(named)
GROUP BY named HAVING 200 * sum(n) >= (SELECT sum(n) FROM states)
