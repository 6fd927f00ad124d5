SELECT concept_id, ancestor_id, distance
FROM (SELECT * FROM live_ids EXCEPT SELECT * FROM translated_ids)
LEFT JOIN (FROM ancestry WHERE ancestor_id IN (FROM eligible_ids)) USING (concept_id)
QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY distance, ancestor_id) = 1
