WITH mutual AS (
    SELECT concept_id, ancestor_id FROM ancestry
    INTERSECT
    SELECT ancestor_id, concept_id FROM ancestry)
SELECT concept_id, min(ancestor_id) AS cycle_id, count(*) AS n_concepts
FROM (SELECT * FROM mutual
      UNION SELECT concept_id, concept_id FROM mutual
      UNION SELECT * FROM is_a_links WHERE child_id = parent_id)
GROUP BY concept_id
