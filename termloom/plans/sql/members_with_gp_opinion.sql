SELECT m.id, m.lc, m.referenced_component_id, m.acceptability_id,
       g.acceptability_id AS acceptability_id_gp
FROM live_members m
LEFT JOIN live_members g
  ON g.referenced_component_id = m.referenced_component_id
 AND g.source_table = 'language_' || m.lc || '_gp_no'
WHERE m.source_table IN ('language_nb_no', 'language_nn_no')
