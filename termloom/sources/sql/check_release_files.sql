SELECT f.file_id, f.file_path,
       (SELECT min(source_table) FROM file_tables t WHERE t.file_id = f.file_id) AS source_table,
       count(fields) AS n_lines,
       count(*) FILTER (len(fields) < len(header)) AS n_short,
       count(*) FILTER (len(fields) > len(header)) AS n_long,
       count(*) FILTER (bad_active) AS n_bad_active
FROM release_files f LEFT JOIN split_lines l ON l.file_id = f.file_id
GROUP BY f.file_id, f.file_path
