SELECT source_table, id, active, concept_id, language_code, type_id, term, refset_id,
       referenced_component_id, acceptability_id, failed_column
FROM checked WHERE failed_column IS NOT NULL
