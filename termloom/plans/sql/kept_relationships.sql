SELECT source_table, id, active, type_id, source_id, destination_id, relationship_group,
       characteristic_type_id
FROM kept_edges
