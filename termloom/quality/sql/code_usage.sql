WITH codes AS (
    UNPIVOT (SELECT family, source_table, type_id, refset_id, acceptability_id FROM raw_rows)
    ON type_id, refset_id, acceptability_id INTO NAME column_name VALUE code),
known (of_edge, column_name, code, meaning) AS (VALUES
    (false, 'type_id', '900000000000003001', 'fsn'),
    (false, 'type_id', '900000000000013009', 'synonym'),
    (false, 'type_id', '900000000000550004', 'definition'),
    (false, 'refset_id', '900000000000508004', 'en-GB'),
    (false, 'refset_id', '900000000000509007', 'en-US'),
    (false, 'acceptability_id', '900000000000548007', 'tilrådd'),
    (false, 'acceptability_id', '900000000000549004', 'akseptabel'),
    (true, 'type_id', '116680003', 'Is a (attribute)'))
SELECT source_table, column_name, code, coalesce(meaning, code) AS label,
       meaning IS NOT NULL AS mapped, count(*) AS n_rows
FROM (SELECT *, family = 'relationship' AS of_edge FROM codes)
LEFT JOIN known USING (of_edge, column_name, code)
GROUP BY ALL
