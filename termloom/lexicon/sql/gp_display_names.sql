WITH wishes AS (FROM eligible_ids, (VALUES ('nb', 'nn'), ('nn', 'nb')) d (wanted_lc, other_lc)),
tiers AS (
    SELECT concept_id, wanted_lc, term, lc,
           CASE WHEN lc = wanted_lc AND acceptability_id_gp = 'tilrådd' THEN 1
                WHEN lc = wanted_lc AND acceptability_id = 'tilrådd' THEN 2
                WHEN lc = other_lc AND acceptability_id_gp = 'tilrådd' THEN 3
                WHEN lc = other_lc AND acceptability_id = 'tilrådd' THEN 4
                WHEN lc = 'en-GB' AND acceptability_id = 'tilrådd' THEN 5
                WHEN lc = 'en-US' AND acceptability_id = 'tilrådd' THEN 6 END AS tier
    FROM wishes JOIN term_rows USING (concept_id)
    WHERE type_id = 'synonym' AND term IS NOT NULL),
best AS (
    SELECT * FROM tiers WHERE tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY concept_id, wanted_lc ORDER BY tier, term) = 1)
SELECT concept_id, wanted_lc, term, lc, tier
FROM wishes LEFT JOIN best USING (concept_id, wanted_lc)
