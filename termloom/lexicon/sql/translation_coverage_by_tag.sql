SELECT coalesce(nullif(regexp_extract(full_name, '\(([^()]+)\)$', 1), ''), '(none)') AS tag,
       count(*) AS n_concepts,
       count(*) FILTER (concept_id IN (FROM eligible_ids)) AS n_translated,
       count(*) FILTER (concept_id IN (SELECT concept_id FROM term_rows WHERE lc = 'nb')) AS n_nb,
       count(*) FILTER (concept_id IN (SELECT concept_id FROM term_rows WHERE lc = 'nn')) AS n_nn,
       count(*) FILTER (concept_id IN (SELECT concept_id FROM definition_rows
                                       WHERE lc IN ('nb', 'nn'))) AS n_defined,
       count(*) FILTER (concept_id IN (FROM eligible_ids)) / count(*) AS translated_share
FROM live_ids LEFT JOIN full_names USING (concept_id)
GROUP BY tag
