SELECT * FROM eligible_ids
WHERE concept_id IN (SELECT concept_id FROM listed) OR NOT EXISTS (FROM listed)
