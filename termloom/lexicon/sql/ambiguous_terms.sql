SELECT lc, wording, concept_id, count(*) OVER (PARTITION BY lc, wording) AS n_concepts, preferred
FROM (SELECT lc, array_to_string(words, ' ') AS wording, concept_id,
             count(*) FILTER (acceptability_id = 'tilrådd') > 0 AS preferred
      FROM worded_terms WHERE len(words) > 0 GROUP BY ALL)
QUALIFY n_concepts > 1
