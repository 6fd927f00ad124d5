WITH dated AS (
    SELECT DISTINCT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS made_in
    FROM delta_rows),
months AS (SELECT DISTINCT made_in AS month_start FROM dated),
applied AS (
    SELECT month_start, source_table, id, active, concept_id
    FROM months JOIN dated ON made_in <= month_start WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_start, source_table, id
                               ORDER BY changed_at DESC, delta_id DESC) = 1),
held AS (
    SELECT * FROM applied
    UNION ALL
    SELECT month_start, source_table, id, active, concept_id
    FROM (FROM months, raw_rows) ANTI JOIN applied USING (month_start, source_table, id)),
alive AS (
    SELECT DISTINCT month_start, id AS concept_id FROM held h
    WHERE active = 1 AND id IS NOT NULL
      AND (source_table = 'concept_no'
           OR source_table = 'concept_int'
              AND NOT EXISTS (SELECT 1 FROM held e WHERE e.month_start = h.month_start
                                AND e.id = h.id AND e.source_table = 'concept_no'))),
described AS (
    SELECT DISTINCT month_start, concept_id FROM held
    WHERE active = 1 AND concept_id IS NOT NULL AND source_table = 'description_no_no')
SELECT month_start,
       (SELECT count(*) FROM alive a WHERE a.month_start = m.month_start) AS n_active,
       (SELECT count(*) FROM described d WHERE d.month_start = m.month_start) AS n_translated,
       (SELECT count(*) FROM alive a JOIN described USING (month_start, concept_id)
        WHERE a.month_start = m.month_start) AS n_eligible
FROM months m
