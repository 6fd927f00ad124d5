SELECT concept_id,
       (SELECT count(*) FROM is_a_links
        WHERE child_id = concept_id AND parent_id <> child_id) AS n_parents,
       (SELECT count(*) FROM is_a_links
        WHERE parent_id = concept_id AND parent_id <> child_id) AS n_children,
       (SELECT count(DISTINCT (type_id, destination_id)) FROM attribute_rows
        WHERE source_id = concept_id) AS n_attributes,
       (SELECT count(DISTINCT source_id) FROM attribute_rows
        WHERE destination_id = concept_id) AS n_used_by
FROM live_ids
