SELECT concept_id, row_number() OVER (ORDER BY concept_id) AS position FROM eligible_ids
