WITH names AS (
    SELECT concept_id, coalesce(term, full_name) AS name
    FROM (FROM preferred_names WHERE lc = 'nb') FULL JOIN full_names USING (concept_id))
SELECT id, source_id, s.name AS source_name, destination_id, d.name AS destination_name,
       relationship_group, type_id, if(type_id = 'Is a (attribute)', type_id, t.name) AS type_name
FROM relation_rows
LEFT JOIN names s ON s.concept_id = source_id
LEFT JOIN names d ON d.concept_id = destination_id
LEFT JOIN names t ON t.concept_id = type_id
