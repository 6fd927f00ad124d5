SELECT delta_id, source_table, id, (row_number() OVER versions)::INTEGER AS version, active,
       changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to
FROM (SELECT DISTINCT * FROM delta_rows WHERE id IS NOT NULL)
WINDOW versions AS (PARTITION BY source_table, id ORDER BY changed_at, delta_id)
