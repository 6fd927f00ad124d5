SELECT source_id, relationship_group,
       list(struct_pack(type_id, destination_id) ORDER BY type_id, destination_id) AS attributes
FROM (SELECT DISTINCT * FROM attribute_rows
      WHERE source_id IN (FROM eligible_ids) OR destination_id IN (FROM eligible_ids))
WHERE relationship_group IS NOT NULL
GROUP BY source_id, relationship_group
