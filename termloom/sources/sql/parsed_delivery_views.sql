-- The unparsed delivery in release_files and release_lines.

CREATE VIEW table_patterns AS
SELECT * FROM (VALUES
    ('concept_no', 'Concept_Snapshot_NO'),
    ('concept_int', 'Concept_Snapshot_INT'),
    ('description_no_no', 'Description_Snapshot-no_NO'),
    ('description_en_no', 'Description_Snapshot-en_NO'),
    ('description_en_int', 'Description_Snapshot-en_INT'),
    ('definition_no_no', 'Definition_Snapshot-no_NO'),
    ('definition_en_no', 'Definition_Snapshot-en_NO'),
    ('definition_en_int', 'Definition_Snapshot-en_INT'),
    ('language_nb_no', 'LanguageSnapshot-nb_NO'),
    ('language_nb_gp_no', 'LanguageSnapshot-nb-gp_NO'),
    ('language_nn_no', 'LanguageSnapshot-nn_NO'),
    ('language_nn_gp_no', 'LanguageSnapshot-nn-gp_NO'),
    ('language_en_no', 'LanguageSnapshot-en_NO'),
    ('language_en_int', 'LanguageSnapshot-en_INT'),
    ('relationship_no', '_Relationship_Snapshot_NO'),
    ('relationship_int', '_Relationship_Snapshot_INT')) t (source_table, pattern);

CREATE VIEW file_tables AS
SELECT file_id, source_table FROM release_files JOIN table_patterns ON contains(file_path, pattern)
WHERE len(string_split(file_path, '/')) >= 4 AND string_split(file_path, '/')[2] = 'Snapshot'
  AND ends_with(file_path, '.txt');

CREATE VIEW numbered_lines AS
SELECT *, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_number
FROM release_lines;

CREATE VIEW split_lines AS
SELECT file_id, file_path, line_number,
       string_split(regexp_replace(header_line, '\r$', ''), chr(9)) AS header,
       string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS fields,
       nullif(fields[list_position(header, 'active')], '') AS active_text,
       active_text IS NOT NULL AND (NOT regexp_full_match(active_text, '[+-]?[0-9]+')
                                    OR TRY_CAST(active_text AS BIGINT) IS NULL) AS bad_active
FROM numbered_lines JOIN release_files USING (file_id)
WHERE regexp_replace(line_text, '\r$', '') <> '';

CREATE VIEW parsed_lines AS
SELECT source_table, file_path, line_number, bad_active, NULL::BIGINT AS effective_time,
       if(bad_active, NULL, TRY_CAST(active_text AS BIGINT)) AS active,
       nullif(fields[list_position(header, 'id')], '') AS id,
       nullif(fields[list_position(header, 'conceptId')], '') AS concept_id,
       nullif(fields[list_position(header, 'languageCode')], '') AS language_code,
       nullif(fields[list_position(header, 'typeId')], '') AS type_id,
       nullif(fields[list_position(header, 'term')], '') AS term,
       nullif(fields[list_position(header, 'refsetId')], '') AS refset_id,
       nullif(fields[list_position(header, 'referencedComponentId')], '')
           AS referenced_component_id,
       nullif(fields[list_position(header, 'acceptabilityId')], '') AS acceptability_id,
       nullif(fields[list_position(header, 'sourceId')], '') AS source_id,
       nullif(fields[list_position(header, 'destinationId')], '') AS destination_id,
       nullif(fields[list_position(header, 'relationshipGroup')], '') AS relationship_group,
       nullif(fields[list_position(header, 'characteristicTypeId')], '') AS characteristic_type_id
FROM split_lines JOIN file_tables USING (file_id);
