SELECT source_table, id, active, concept_id, language_code, type_id, term FROM kept_text
