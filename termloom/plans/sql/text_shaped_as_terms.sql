SELECT t.concept_id, t.id AS term_id, t.term, m.lc, t.type_id, m.acceptability_id,
       NULL::VARCHAR AS acceptability_id_gp
FROM kept_text t
JOIN live_members m
  ON m.referenced_component_id = t.id
 AND contains(m.source_table, '_en_') = contains(t.source_table, '_en_')
