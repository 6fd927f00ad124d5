WITH judged AS (
    SELECT source_table, bad_active, active,
           CASE split_part(source_table, '_', 1)
                WHEN 'relationship' THEN true
                WHEN 'concept' THEN active IN (0, 1)
                WHEN 'language' THEN active IN (0, 1) AND acceptability_id IN (
                    '900000000000548007', '900000000000549004', 'tilrådd', 'akseptabel')
                ELSE active IN (0, 1) AND language_code IN ('no', 'en') AND type_id IN (
                    '900000000000003001', '900000000000013009', '900000000000550004',
                    'fsn', 'synonym', 'definition') END AS is_valid
    FROM parsed_lines)
SELECT source_table, count(*) FILTER (NOT bad_active) AS n_rows,
       count(*) FILTER (active = 1) AS n_active,
       count(*) FILTER (NOT bad_active AND is_valid IS NOT TRUE) AS n_invalid,
       count(*) FILTER (bad_active) AS n_rejected
FROM judged GROUP BY source_table
