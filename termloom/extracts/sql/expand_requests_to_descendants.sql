SELECT request_id, l.concept_id, min(distance) AS distance
FROM listed s JOIN lineage l ON l.ancestor_id = s.concept_id
WHERE s.concept_id IN (FROM live_ids) AND l.concept_id IN (FROM eligible_ids)
GROUP BY ALL
