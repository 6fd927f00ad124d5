SELECT source_table, id, concept_id, language_code, type_id, term, 'language' AS problem
FROM live_text WHERE language_code = if(contains(source_table, '_en_'), 'no', 'en')
UNION ALL
SELECT source_table, id, concept_id, language_code, type_id, term, 'type'
FROM live_text
WHERE if(family = 'description', type_id = 'definition', type_id IN ('fsn', 'synonym'))
