SELECT concept_id,
       (SELECT count(DISTINCT id) FROM next_in_force d
        WHERE d.source_table = 'description_no_no' AND d.concept_id = r.concept_id)
           AS n_descriptions,
       (SELECT count(*) FROM next_is_a_links WHERE parent_id = r.concept_id) AS n_children,
       (SELECT count(DISTINCT source_id) FROM next_attribute_rows
        WHERE destination_id = r.concept_id) AS n_used_by,
       (SELECT count(*) FROM listed l WHERE l.concept_id = r.concept_id) AS n_requests
FROM (SELECT * FROM live_ids EXCEPT SELECT * FROM next_live_ids) r
