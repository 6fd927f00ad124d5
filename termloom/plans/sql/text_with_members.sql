SELECT t.id AS text_id, t.concept_id, t.type_id, t.term, m.lc, m.acceptability_id
FROM kept_text t
JOIN live_members m
  ON m.referenced_component_id = t.id
 AND contains(m.source_table, '_en_') = contains(t.source_table, '_en_')
