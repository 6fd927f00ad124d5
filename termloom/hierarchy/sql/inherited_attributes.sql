SELECT concept_id, type_id, destination_id, min(distance) AS distance
FROM eligible_ids JOIN lineage USING (concept_id) JOIN attribute_rows ON source_id = ancestor_id
GROUP BY ALL
