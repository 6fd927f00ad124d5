WITH synonyms AS (FROM term_rows WHERE type_id = 'synonym' AND term IS NOT NULL)
SELECT concept_id, n.lc, n.term AS term_no, e.term AS term_en,
       count(*) FILTER (n.acceptability_id = 'tilrådd' AND e.acceptability_id = 'tilrådd') > 0
           AS both_preferred
FROM synonyms n JOIN synonyms e USING (concept_id)
WHERE n.lc IN ('nb', 'nn') AND e.lc IN ('en-GB', 'en-US')
GROUP BY ALL
