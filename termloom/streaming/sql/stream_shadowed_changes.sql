SELECT d.delta_id, d.source_table, d.id, d.active,
       count(*) FILTER (e.active = 1) > 0 AS extension_active,
       extension_active <> coalesce(d.active = 1, false) AS disagrees
FROM delta_rows d
JOIN raw_rows e ON e.id = d.id AND e.source_table = replace(d.source_table, '_int', '_no')
WHERE ends_with(d.source_table, '_int')
GROUP BY d.delta_id, d.source_table, d.id, d.active
