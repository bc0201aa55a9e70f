-- One row per listed name.
SELECT sample_id, instrument,
       unnest(string_split(trim(researchers, $white_space), '; ')) AS researcher
FROM experiments
