-- The release job, step by step, over the five snapshot tables.

CREATE VIEW raw_rows AS
SELECT 'concept' AS family, source_table, effective_time, id, active FROM concepts
UNION ALL BY NAME
SELECT 'description' AS family, source_table, effective_time, id, active,
       concept_id, language_code, type_id, term
FROM descriptions
UNION ALL BY NAME
SELECT 'definition' AS family, source_table, effective_time, id, active,
       concept_id, language_code, type_id, term
FROM definitions
UNION ALL BY NAME
SELECT 'language' AS family, source_table, effective_time, id, active,
       refset_id, referenced_component_id, acceptability_id
FROM language_members
UNION ALL BY NAME
SELECT 'relationship' AS family, source_table, effective_time, id, active,
       source_id, destination_id, relationship_group, type_id, characteristic_type_id
FROM relationships;

CREATE VIEW decoded AS
SELECT * EXCLUDE (effective_time) REPLACE (
    CASE WHEN family = 'relationship'
         THEN if(type_id = '116680003', 'Is a (attribute)', type_id)
         WHEN type_id = '900000000000003001' THEN 'fsn'
         WHEN type_id = '900000000000013009' THEN 'synonym'
         WHEN type_id = '900000000000550004' THEN 'definition'
         ELSE type_id END AS type_id,
    CASE refset_id WHEN '900000000000508004' THEN 'en-GB'
                   WHEN '900000000000509007' THEN 'en-US'
                   ELSE refset_id END AS refset_id,
    CASE acceptability_id WHEN '900000000000548007' THEN 'tilrådd'
                          WHEN '900000000000549004' THEN 'akseptabel'
                          ELSE acceptability_id END AS acceptability_id)
FROM raw_rows;

CREATE VIEW checked AS
SELECT *,
       CASE WHEN family = 'relationship' THEN NULL
            WHEN (active IN (0, 1)) IS NOT TRUE THEN 'active'
            WHEN family = 'concept' THEN NULL
            WHEN family = 'language'
            THEN if(acceptability_id IN ('tilrådd', 'akseptabel'), NULL, 'acceptability_id')
            WHEN (language_code IN ('no', 'en')) IS NOT TRUE THEN 'language_code'
            WHEN (type_id IN ('fsn', 'synonym', 'definition')) IS NOT TRUE THEN 'type_id'
       END AS failed_column
FROM decoded;

CREATE VIEW merged AS
SELECT * FROM decoded WHERE NOT ends_with(source_table, '_int')
UNION ALL
SELECT * FROM decoded b
WHERE ends_with(source_table, '_int') AND id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM decoded e
                  WHERE e.id = b.id AND e.source_table = replace(b.source_table, '_int', '_no'));

CREATE VIEW in_force AS
SELECT * FROM merged WHERE active = 1;

CREATE VIEW live_ids AS
SELECT DISTINCT id AS concept_id FROM in_force WHERE family = 'concept' AND id IS NOT NULL;

CREATE VIEW translated_ids AS
SELECT DISTINCT concept_id FROM in_force
WHERE source_table = 'description_no_no' AND concept_id IS NOT NULL;

CREATE VIEW eligible_ids AS
SELECT * FROM live_ids INTERSECT SELECT * FROM translated_ids;

CREATE VIEW live_text AS
SELECT * FROM in_force WHERE family IN ('description', 'definition');

CREATE VIEW live_members AS
SELECT *,
       CASE WHEN contains(source_table, '_nb_') THEN 'nb'
            WHEN contains(source_table, '_nn_') THEN 'nn'
            ELSE refset_id END AS lc
FROM in_force WHERE family = 'language';

CREATE VIEW kept_text AS
SELECT * FROM live_text
WHERE source_table = 'description_no_no' OR concept_id IN (FROM eligible_ids);

CREATE VIEW kept_members AS
SELECT * FROM live_members m
WHERE EXISTS (
    SELECT 1 FROM kept_text t
    WHERE t.id = m.referenced_component_id
      AND ends_with(t.source_table, CASE m.source_table WHEN 'language_en_int' THEN '_en_int'
                                                        WHEN 'language_en_no' THEN '_en_no'
                                                        ELSE '_no_no' END));

CREATE VIEW kept_edges AS
SELECT * FROM in_force
WHERE family = 'relationship'
  AND (source_id IN (FROM eligible_ids) OR destination_id IN (FROM eligible_ids));

CREATE VIEW text_uses AS
SELECT t.family, contains(t.source_table, '_en_') AS english, t.concept_id, t.id, t.term, t.type_id,
       m.lc, m.acceptability_id, contains(m.source_table, '_gp_') AS gp
FROM kept_text t
JOIN kept_members m
  ON m.referenced_component_id = t.id
 AND contains(m.source_table, '_en_') = contains(t.source_table, '_en_');

CREATE VIEW term_rows AS
SELECT u.english, u.concept_id, u.id AS term_id, u.term, u.lc, u.type_id, u.acceptability_id,
       g.acceptability_id AS acceptability_id_gp
FROM text_uses u
LEFT JOIN kept_members g
  ON g.referenced_component_id = u.id
 AND g.source_table = if(u.english, NULL, 'language_' || u.lc || '_gp_no')
WHERE u.family = 'description' AND u.type_id IN ('fsn', 'synonym') AND NOT u.gp;

CREATE VIEW definition_rows AS
SELECT english, concept_id, id AS definition_id, term, lc
FROM text_uses WHERE family = 'definition' AND type_id = 'definition';

CREATE VIEW relation_rows AS
SELECT id, active, source_id, destination_id, relationship_group, type_id, characteristic_type_id
FROM kept_edges;

CREATE VIEW flat_rows AS
SELECT output_table, concept_id, term_id, definition_id, term, lc, type_id, acceptability_id,
       acceptability_id_gp, id, active, source_id, destination_id, relationship_group,
       characteristic_type_id
FROM (SELECT 'ids' AS output_table, * FROM eligible_ids
      UNION ALL BY NAME SELECT 'terms' AS output_table, * FROM term_rows
      UNION ALL BY NAME SELECT 'definitions' AS output_table, * FROM definition_rows
      UNION ALL BY NAME SELECT 'relations' AS output_table, * FROM relation_rows);

CREATE VIEW full_names AS
SELECT concept_id, min(term) AS full_name FROM live_text
WHERE starts_with(source_table, 'description_en') AND type_id = 'fsn' AND term IS NOT NULL
GROUP BY concept_id;

CREATE VIEW preferred_names AS
SELECT concept_id, lc, min(term) AS term FROM term_rows
WHERE type_id = 'synonym' AND acceptability_id = 'tilrådd' AND term IS NOT NULL
GROUP BY concept_id, lc;

CREATE VIEW worded_terms AS
SELECT *, regexp_extract_all(lower(term), '[\p{L}\p{N}]+') AS words FROM term_rows
WHERE concept_id IS NOT NULL AND lc IS NOT NULL AND term IS NOT NULL;

CREATE VIEW is_a_links AS
SELECT DISTINCT source_id AS child_id, destination_id AS parent_id FROM in_force
WHERE type_id = 'Is a (attribute)' AND source_id IS NOT NULL AND destination_id IS NOT NULL;

CREATE VIEW attribute_rows AS
SELECT source_id, relationship_group, type_id, destination_id FROM in_force
WHERE type_id <> 'Is a (attribute)' AND source_id IS NOT NULL AND destination_id IS NOT NULL;

CREATE VIEW ancestry AS
WITH RECURSIVE walk (concept_id, ancestor_id, distance) USING KEY (concept_id, ancestor_id) AS (
    SELECT child_id, parent_id, 1 FROM is_a_links
    UNION ALL
    SELECT DISTINCT w.concept_id, l.parent_id, w.distance + 1
    FROM walk w JOIN is_a_links l ON l.child_id = w.ancestor_id
    ANTI JOIN recurring.walk seen
      ON seen.concept_id = w.concept_id AND seen.ancestor_id = l.parent_id)
SELECT * FROM walk WHERE concept_id <> ancestor_id;

CREATE VIEW lineage AS
SELECT * FROM ancestry UNION ALL SELECT concept_id, concept_id, 0 FROM live_ids;

CREATE VIEW listed AS
SELECT DISTINCT request_id, unnest(string_split(id_filter, ',')) AS concept_id
FROM extract_requests WHERE id_filter <> '';

CREATE VIEW request_selection AS
SELECT request_id, concept_id,
       row_number() OVER (PARTITION BY request_id ORDER BY concept_id) AS position
FROM (SELECT request_id, concept_id FROM listed JOIN eligible_ids USING (concept_id)
      UNION ALL
      SELECT request_id, concept_id FROM extract_requests, eligible_ids
      WHERE coalesce(id_filter, '') = '')
JOIN extract_requests USING (request_id)
QUALIFY CASE WHEN concept_limit > 0 THEN position <= concept_limit
             WHEN concept_limit < 0
             THEN position <= count(*) OVER (PARTITION BY request_id) + concept_limit
             ELSE true END;

-- Runs with an id list or a limit: one for each request, one for all lists, one for the first 50.

CREATE VIEW run_ids AS
SELECT request_id::VARCHAR AS run, concept_id FROM request_selection
JOIN extract_requests USING (request_id) WHERE id_filter <> '' OR concept_limit <> 0
UNION ALL
SELECT 'lists', concept_id FROM eligible_ids WHERE concept_id IN (SELECT concept_id FROM listed)
UNION ALL
(SELECT 'first', concept_id FROM eligible_ids ORDER BY concept_id LIMIT 50);

CREATE VIEW run_text AS
SELECT * FROM live_text JOIN run_ids USING (concept_id);

CREATE VIEW run_uses AS
SELECT t.run, t.family, t.concept_id, t.id, t.term, t.type_id, m.lc, m.acceptability_id,
       m.source_table AS member_table
FROM run_text t
JOIN live_members m
  ON m.referenced_component_id = t.id
 AND contains(m.source_table, '_en_') = contains(t.source_table, '_en_')
SEMI JOIN run_text own
  ON own.run = t.run AND own.id = t.id
 AND contains(own.source_table, '_en_') = contains(m.source_table, '_en_')
 AND ends_with(own.source_table, '_int') = ends_with(m.source_table, '_int');

CREATE VIEW run_rows AS
SELECT run, output_table, concept_id, term_id, definition_id, term, lc, type_id, acceptability_id,
       acceptability_id_gp, id, active, source_id, destination_id, relationship_group,
       characteristic_type_id
FROM (SELECT 'ids' AS output_table, * FROM run_ids
      UNION ALL BY NAME
      SELECT 'terms' AS output_table, u.run, u.concept_id, u.id AS term_id, u.term, u.lc, u.type_id,
             u.acceptability_id, g.acceptability_id AS acceptability_id_gp
      FROM run_uses u
      LEFT JOIN live_members g
        ON g.referenced_component_id = u.id
       AND g.source_table = left(u.member_table, 11) || '_gp_no'
      WHERE u.family = 'description' AND u.type_id IN ('fsn', 'synonym')
        AND NOT contains(u.member_table, '_gp_')
      UNION ALL BY NAME
      SELECT 'definitions' AS output_table, run, concept_id, id AS definition_id, term, lc
      FROM run_uses WHERE family = 'definition' AND type_id = 'definition'
      UNION ALL BY NAME
      SELECT 'relations' AS output_table, run, r.*
      FROM relation_rows r, (VALUES ('lists'), ('first')) runs (run)
      WHERE EXISTS (SELECT 1 FROM run_ids i WHERE i.run = runs.run AND i.concept_id = r.source_id)
         OR EXISTS (SELECT 1 FROM run_ids i
                    WHERE i.run = runs.run AND i.concept_id = r.destination_id));
