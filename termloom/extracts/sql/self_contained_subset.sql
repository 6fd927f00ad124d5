WITH RECURSIVE reached (concept_id, distance) USING KEY (concept_id) AS (
    SELECT concept_id, 0 FROM eligible_ids WHERE concept_id IN (SELECT concept_id FROM listed)
    UNION ALL
    SELECT DISTINCT e.destination_id, r.distance + 1
    FROM reached r JOIN in_force e ON e.source_id = r.concept_id
    ANTI JOIN recurring.reached seen ON seen.concept_id = e.destination_id
    WHERE e.destination_id IS NOT NULL)
SELECT concept_id, distance, concept_id IN (FROM eligible_ids) AS eligible FROM reached
