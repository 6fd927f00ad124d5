SELECT m.source_table AS member_table, m.id AS member_id, m.lc, t.source_table AS text_table,
       t.id AS text_id, t.concept_id, t.term
FROM (SELECT * FROM live_members EXCEPT ALL SELECT * FROM kept_members) m
JOIN kept_text t ON t.id = m.referenced_component_id
WHERE contains(m.source_table, '_en_') AND contains(t.source_table, '_en_')
