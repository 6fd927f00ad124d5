SELECT * FROM eligible_ids ORDER BY concept_id LIMIT 50
