WITH t AS (
    SELECT concept_id,
           list(struct_pack(lc, type_id, term_id, term, acceptability_id, acceptability_id_gp)
                ORDER BY lc NULLS FIRST, type_id, term_id, term NULLS FIRST,
                         acceptability_id NULLS FIRST, acceptability_id_gp NULLS FIRST) AS found
    FROM (SELECT DISTINCT * EXCLUDE (english) FROM term_rows) GROUP BY concept_id),
d AS (
    SELECT concept_id,
           list(struct_pack(lc, definition_id, term)
                ORDER BY lc NULLS FIRST, definition_id, term NULLS FIRST) AS found
    FROM (SELECT DISTINCT * EXCLUDE (english) FROM definition_rows) GROUP BY concept_id),
p AS (
    SELECT child_id AS concept_id, list(parent_id ORDER BY parent_id) AS found
    FROM is_a_links GROUP BY child_id)
SELECT concept_id, coalesce(t.found, []) AS terms, coalesce(d.found, []) AS definitions,
       coalesce(p.found, []) AS parents
FROM eligible_ids
LEFT JOIN t USING (concept_id) LEFT JOIN d USING (concept_id) LEFT JOIN p USING (concept_id)
