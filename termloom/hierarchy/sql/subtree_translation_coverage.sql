SELECT ancestor_id AS concept_id, count(*) AS n_concepts, count(e.concept_id) AS n_translated,
       n_translated / n_concepts AS translated_share
FROM lineage l LEFT JOIN eligible_ids e ON e.concept_id = l.concept_id
WHERE l.concept_id IN (FROM live_ids) AND ancestor_id IN (FROM live_ids)
GROUP BY ancestor_id
