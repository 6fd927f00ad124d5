SELECT source_table, id, active, refset_id, referenced_component_id, acceptability_id, lc
FROM live_members
