WITH sides AS (
    SELECT source_table, id, count(*) FILTER (active = 1) > 0 AS is_on,
           max(effective_time) AS edited
    FROM raw_rows WHERE id IS NOT NULL GROUP BY ALL)
SELECT e.source_table, e.id,
       CASE WHEN b.id IS NULL THEN 'added'
            WHEN b.is_on THEN if(e.is_on, 'replaced', 'retired')
            ELSE if(e.is_on, 'revived', 'still_inactive') END AS effect,
       b.edited AS base_time, e.edited AS extension_time,
       (b.edited > e.edited) IS TRUE AS base_is_newer
FROM sides e
LEFT JOIN sides b ON b.id = e.id AND b.source_table = regexp_replace(e.source_table, 'no$', 'int')
WHERE e.source_table IN ('concept_no', 'description_en_no', 'definition_en_no', 'language_en_no',
                         'relationship_no')
