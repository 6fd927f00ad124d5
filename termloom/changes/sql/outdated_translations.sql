WITH edits AS (
    SELECT *, max(changed_at) FILTER (source_table = 'description_no_no')
                  OVER (PARTITION BY concept_id) AS norwegian_changed_at
    FROM delta_rows WHERE id IS NOT NULL AND concept_id IN (FROM next_eligible_ids))
SELECT concept_id, max(changed_at) AS english_changed_at, norwegian_changed_at,
       count(DISTINCT delta_id) FILTER ((changed_at <= norwegian_changed_at) IS NOT TRUE)
           AS n_changes
FROM edits WHERE source_table IN ('description_en_int', 'description_en_no')
GROUP BY concept_id, norwegian_changed_at HAVING n_changes > 0
