SELECT concept_id, term_id, term, lc, type_id, acceptability_id, acceptability_id_gp,
       count(*) FILTER (NOT later) AS n_before, count(*) FILTER (later) AS n_after
FROM (SELECT *, false AS later FROM term_rows UNION ALL SELECT *, true FROM next_term_rows)
GROUP BY ALL HAVING n_before <> n_after
