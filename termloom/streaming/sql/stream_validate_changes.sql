WITH labelled AS (
    SELECT DISTINCT delta_id, source_table, id, active, language_code,
           split_part(source_table, '_', 1) AS family,
           CASE WHEN family = 'relationship' AND type_id = '116680003' THEN 'Is a (attribute)'
                WHEN family NOT IN ('description', 'definition') THEN type_id
                WHEN type_id = '900000000000003001' THEN 'fsn'
                WHEN type_id = '900000000000013009' THEN 'synonym'
                WHEN type_id = '900000000000550004' THEN 'definition'
                ELSE type_id END AS type_id,
           CASE refset_id WHEN '900000000000508004' THEN 'en-GB'
                          WHEN '900000000000509007' THEN 'en-US'
                          ELSE refset_id END AS refset_id,
           CASE acceptability_id WHEN '900000000000548007' THEN 'tilrådd'
                                 WHEN '900000000000549004' THEN 'akseptabel'
                                 ELSE acceptability_id END AS acceptability_id
    FROM delta_rows)
SELECT delta_id, source_table, id, type_id, refset_id, acceptability_id,
       CASE WHEN family = 'relationship' THEN NULL
            WHEN (active IN (0, 1)) IS NOT TRUE THEN 'active'
            WHEN family = 'concept' THEN NULL
            WHEN family = 'language'
            THEN if(acceptability_id IN ('tilrådd', 'akseptabel'), NULL, 'acceptability_id')
            WHEN (language_code IN ('no', 'en')) IS NOT TRUE THEN 'language_code'
            WHEN (type_id IN ('fsn', 'synonym', 'definition')) IS NOT TRUE THEN 'type_id'
       END AS failed_column
FROM labelled
