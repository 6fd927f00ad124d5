SELECT concept_id,
       min(term) FILTER (lc = 'nb') AS term_nb,
       min(term) FILTER (lc = 'nn') AS term_nn,
       min(term) FILTER (lc = 'en-GB') AS term_en_gb,
       min(term) FILTER (lc = 'en-US') AS term_en_us,
       full_name
FROM eligible_ids
LEFT JOIN preferred_names USING (concept_id)
LEFT JOIN full_names USING (concept_id)
GROUP BY concept_id, full_name
