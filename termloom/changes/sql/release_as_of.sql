WITH made AS (
    SELECT * FROM (SELECT DISTINCT * FROM delta_rows)
    WHERE id IS NOT NULL AND epoch_us(changed_at) <= epoch_us(TIMESTAMP '2025-10-01')
    QUALIFY row_number() OVER (PARTITION BY source_table, id
                               ORDER BY changed_at DESC, delta_id DESC) = 1)
SELECT * EXCLUDE (family, effective_time) FROM raw_rows ANTI JOIN made USING (source_table, id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at) FROM made
