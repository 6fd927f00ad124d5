WITH packaged AS (SELECT id, source_table FROM concepts WHERE id IS NOT NULL)
SELECT concept_id,
       concept_id IN (SELECT id FROM packaged WHERE source_table = 'concept_int') AS in_base,
       concept_id IN (SELECT id FROM packaged WHERE source_table = 'concept_no') AS in_extension,
       concept_id IN (FROM live_ids) AS live,
       concept_id IN (FROM translated_ids) AS translated,
       concept_id IN (FROM eligible_ids) AS eligible
FROM (SELECT * FROM translated_ids UNION SELECT id FROM packaged)
