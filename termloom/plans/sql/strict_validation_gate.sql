SELECT source_table, count(family) AS n_rows, count(failed_column) AS n_invalid,
       n_invalid = 0 AS table_accepted,
       NOT EXISTS (SELECT 1 FROM checked WHERE failed_column IS NOT NULL) AS release_accepted
FROM table_patterns LEFT JOIN checked USING (source_table)
GROUP BY source_table
