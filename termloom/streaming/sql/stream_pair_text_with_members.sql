WITH edits AS (SELECT DISTINCT * FROM delta_rows WHERE active = 1)
SELECT t.delta_id AS text_delta_id, t.id AS text_id, t.concept_id, m.delta_id AS member_delta_id,
       m.source_table AS member_table,
       CASE m.acceptability_id WHEN '900000000000548007' THEN 'tilrådd'
                               WHEN '900000000000549004' THEN 'akseptabel'
                               ELSE m.acceptability_id END AS acceptability_id
FROM edits t
LEFT JOIN (FROM edits WHERE starts_with(source_table, 'language')) m
  ON m.referenced_component_id = t.id
 AND contains(m.source_table, '_en_') = contains(t.source_table, '_en_')
 AND abs(epoch_us(m.changed_at) - epoch_us(t.changed_at)) <= 86400000000
WHERE split_part(t.source_table, '_', 1) IN ('description', 'definition')
