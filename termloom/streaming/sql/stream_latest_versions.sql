SELECT source_table, id, active, concept_id, language_code, type_id, term, refset_id,
       referenced_component_id, acceptability_id, source_id, destination_id, relationship_group,
       characteristic_type_id, delta_id, changed_at
FROM winners
