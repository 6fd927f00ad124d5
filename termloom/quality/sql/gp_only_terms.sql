SELECT DISTINCT t.concept_id, t.id AS term_id, t.term, g.lc,
       g.acceptability_id AS acceptability_id_gp
FROM live_text t JOIN live_members g ON g.referenced_component_id = t.id
WHERE t.source_table = 'description_no_no' AND t.type_id IN ('fsn', 'synonym')
  AND contains(g.source_table, '_gp_')
  AND NOT EXISTS (SELECT 1 FROM live_members m
                  WHERE m.referenced_component_id = t.id
                    AND m.source_table = replace(g.source_table, '_gp', ''))
