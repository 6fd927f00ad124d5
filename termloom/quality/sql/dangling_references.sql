WITH pointers AS (
    SELECT source_table, id, 'concept_id' AS column_name, concept_id AS target_id, 'concept' AS kind
    FROM live_text
    UNION ALL
    SELECT source_table, id, 'source_id', source_id, 'concept'
    FROM in_force WHERE family = 'relationship'
    UNION ALL
    SELECT source_table, id, 'destination_id', destination_id, 'concept'
    FROM in_force WHERE family = 'relationship'
    UNION ALL
    SELECT source_table, id, 'referenced_component_id', referenced_component_id,
           if(contains(source_table, '_en_'), 'en', 'no')
    FROM live_members),
targets AS (
    SELECT id AS target_id, is_live,
           if(family = 'concept', 'concept', if(contains(source_table, '_en_'), 'en', 'no')) AS kind
    FROM (SELECT *, false AS is_live FROM decoded UNION ALL SELECT *, true FROM in_force)
    WHERE family IN ('concept', 'description', 'definition'))
SELECT source_table, id, column_name, target_id,
       CASE WHEN target_id IS NULL THEN 'empty'
            WHEN EXISTS (SELECT 1 FROM targets t
                         WHERE t.kind = p.kind AND t.target_id = p.target_id) THEN 'inactive'
            ELSE 'unknown' END AS problem
FROM pointers p ANTI JOIN (FROM targets WHERE is_live) USING (kind, target_id)
