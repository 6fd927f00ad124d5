WITH RECURSIVE inner_links AS (
    FROM is_a_links WHERE child_id IN (FROM live_ids) AND parent_id IN (FROM live_ids)),
neighbours (a, b) AS (FROM inner_links UNION SELECT parent_id, child_id FROM inner_links),
islands (concept_id, island_id) USING KEY (concept_id) AS (
    SELECT concept_id, concept_id FROM live_ids
    UNION ALL
    SELECT b, min(i.island_id)
    FROM islands i JOIN neighbours ON a = i.concept_id
    JOIN recurring.islands known ON known.concept_id = b
    WHERE i.island_id < known.island_id
    GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY island_id) AS n_concepts FROM islands
