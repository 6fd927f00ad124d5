SELECT source_table, id, active, concept_id, language_code, type_id, term FROM kept_text
WHERE if(family = 'description', type_id IN ('fsn', 'synonym'), type_id = 'definition')
