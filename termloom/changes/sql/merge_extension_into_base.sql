SELECT * EXCLUDE (family, effective_time), effective_time FROM raw_rows b
WHERE NOT ends_with(source_table, '_int')
   OR (id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM raw_rows e
                       WHERE e.id = b.id
                         AND e.source_table = replace(b.source_table, '_int', '_no')))
