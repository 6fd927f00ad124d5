-- The five tables after the latest change of each row has been applied.

CREATE VIEW winners AS
SELECT * FROM (SELECT DISTINCT * FROM delta_rows WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY source_table, id
                           ORDER BY changed_at DESC, delta_id DESC) = 1;

CREATE VIEW updated_rows AS
SELECT * EXCLUDE (family) FROM raw_rows ANTI JOIN winners USING (source_table, id)
UNION ALL BY NAME
SELECT * FROM winners;

CREATE VIEW next_concepts AS
SELECT * FROM updated_rows WHERE starts_with(source_table, 'concept');

CREATE VIEW next_descriptions AS
SELECT * FROM updated_rows WHERE starts_with(source_table, 'description');

CREATE VIEW next_definitions AS
SELECT * FROM updated_rows WHERE starts_with(source_table, 'definition');

CREATE VIEW next_language_members AS
SELECT * FROM updated_rows WHERE starts_with(source_table, 'language');

CREATE VIEW next_relationships AS
SELECT * FROM updated_rows WHERE starts_with(source_table, 'relationship');
