WITH modelled AS (
    SELECT source_id AS concept_id,
           list((relationship_group, type_id, destination_id)
                ORDER BY relationship_group, type_id, destination_id) AS triples
    FROM (SELECT DISTINCT * FROM attribute_rows) GROUP BY source_id),
placed AS (
    SELECT child_id AS concept_id, list(parent_id ORDER BY parent_id) AS parents
    FROM is_a_links GROUP BY child_id)
SELECT concept_id, min(concept_id) OVER alike AS first_id, count(*) OVER alike AS n_concepts
FROM live_ids JOIN modelled USING (concept_id) LEFT JOIN placed USING (concept_id)
WINDOW alike AS (PARTITION BY triples, parents)
QUALIFY n_concepts > 1
