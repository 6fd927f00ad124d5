SELECT request_id, source_id AS concept_id, type_id, count(DISTINCT destination_id) AS n_values
FROM listed s
JOIN lineage l ON l.ancestor_id = s.concept_id
JOIN attribute_rows ON destination_id = l.concept_id
WHERE s.concept_id IN (FROM live_ids) AND source_id IN (FROM eligible_ids)
GROUP BY request_id, source_id, type_id
