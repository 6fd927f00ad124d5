SELECT concept_id, lc,
       count(DISTINCT term_id) FILTER (type_id = 'synonym' AND acceptability_id = 'tilrådd')
           AS n_preferred,
       count(DISTINCT term_id) FILTER (type_id = 'fsn') AS n_fsn
FROM term_rows WHERE concept_id IS NOT NULL AND lc IS NOT NULL
GROUP BY concept_id, lc HAVING n_preferred <> 1 OR n_fsn > 1
