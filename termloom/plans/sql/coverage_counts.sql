SELECT (SELECT count(*) FROM (SELECT DISTINCT id FROM in_force
                              WHERE family = 'concept')) AS n_active,
       (SELECT count(*) FROM (SELECT DISTINCT concept_id FROM in_force
                              WHERE source_table = 'description_no_no')) AS n_translated,
       (SELECT count(*) FROM eligible_ids) AS n_eligible
