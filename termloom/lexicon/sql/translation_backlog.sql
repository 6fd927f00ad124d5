WITH referrers AS (
    SELECT DISTINCT destination_id AS concept_id, source_id FROM in_force
    WHERE source_id IN (FROM eligible_ids))
SELECT concept_id, full_name, count(source_id) AS n_referrers,
       row_number() OVER (ORDER BY n_referrers DESC, concept_id) AS position
FROM (SELECT * FROM live_ids EXCEPT SELECT * FROM translated_ids)
LEFT JOIN full_names USING (concept_id) LEFT JOIN referrers USING (concept_id)
GROUP BY concept_id, full_name
