SELECT source_table, id, count(*) AS n_rows,
       count(DISTINCT (active, concept_id, language_code, type_id, term, refset_id,
                       referenced_component_id, acceptability_id, source_id, destination_id,
                       relationship_group, characteristic_type_id)) AS n_versions,
       count(*) FILTER (active = 1) BETWEEN 1 AND count(*) - 1 AS active_conflict
FROM raw_rows WHERE id IS NOT NULL
GROUP BY source_table, id HAVING count(*) > 1
