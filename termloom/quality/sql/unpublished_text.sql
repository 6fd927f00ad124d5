SELECT * FROM (
    SELECT source_table, id, concept_id, term,
           CASE WHEN source_table <> 'description_no_no'
                     AND (concept_id IN (FROM eligible_ids)) IS NOT TRUE THEN 'concept'
                WHEN if(family = 'description', type_id IN ('fsn', 'synonym'),
                        type_id = 'definition') IS NOT TRUE THEN 'type'
                WHEN NOT EXISTS (SELECT 1 FROM text_uses u
                                 WHERE u.id = t.id AND u.family = t.family
                                   AND u.english = contains(t.source_table, '_en_')
                                   AND (u.family = 'definition' OR NOT u.gp)) THEN 'member'
           END AS reason
    FROM live_text t)
WHERE reason IS NOT NULL
