SELECT level::INTEGER AS level,
       if(level >= 1, coalesce(t.lc, '(none)'), '(all)') AS lc,
       if(level >= 2, coalesce(t.type_id, '(none)'), '(all)') AS type_id,
       if(level >= 3, coalesce(t.acceptability_id, '(none)'), '(all)') AS acceptability_id,
       if(level >= 4, coalesce(t.acceptability_id_gp, '(none)'), '(all)') AS acceptability_id_gp,
       count(*) AS n_rows, count(DISTINCT term_id) AS n_terms,
       count(DISTINCT concept_id) AS n_concepts, avg(length(term)) AS mean_length
FROM term_rows t, range(5) levels (level)
GROUP BY 1, 2, 3, 4, 5
