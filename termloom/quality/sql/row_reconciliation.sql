WITH all_counts AS (SELECT source_table, count(*) AS n_rows FROM raw_rows GROUP BY ALL),
merged_counts AS (
    SELECT source_table, count(*) AS n_merged, count(*) FILTER (active = 1) AS n_live
    FROM merged GROUP BY ALL),
kept_counts AS (
    SELECT source_table, count(*) AS n
    FROM (SELECT source_table FROM in_force WHERE family = 'concept'
          UNION ALL SELECT source_table FROM kept_text
          UNION ALL SELECT source_table FROM kept_members
          UNION ALL SELECT source_table FROM kept_edges)
    GROUP BY ALL)
SELECT source_table, n_rows, n_rows - coalesce(n_merged, 0) AS n_overridden,
       coalesce(n_merged - n_live, 0) AS n_inactive,
       coalesce(n_live, 0) - coalesce(n, 0) AS n_out_of_scope, coalesce(n, 0) AS n_kept
FROM all_counts
LEFT JOIN merged_counts USING (source_table)
LEFT JOIN kept_counts USING (source_table)
