SELECT e.concept_id, lc_a, lc_b, a.term AS term_a, b.term AS term_b,
       CASE WHEN a.term <> b.term THEN 'wording'
            WHEN a.term IS NOT NULL THEN 'only_a'
            ELSE 'only_b' END AS difference
FROM eligible_ids e
CROSS JOIN (VALUES ('nb', 'nn'), ('en-GB', 'en-US')) d (lc_a, lc_b)
LEFT JOIN preferred_names a ON a.concept_id = e.concept_id AND a.lc = lc_a
LEFT JOIN preferred_names b ON b.concept_id = e.concept_id AND b.lc = lc_b
WHERE a.term IS DISTINCT FROM b.term
