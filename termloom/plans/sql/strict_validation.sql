SELECT false AS accepted, source_table, failed_column, count(*) AS n_rows
FROM checked WHERE failed_column IS NOT NULL GROUP BY source_table, failed_column
UNION ALL
SELECT true, NULL, NULL, 0 FROM checked HAVING count(failed_column) = 0
