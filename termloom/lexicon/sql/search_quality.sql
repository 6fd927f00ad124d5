SELECT coalesce(lc, '(none)') AS lc, count(*) AS n_searches,
       count(*) FILTER (s.search_id NOT IN (SELECT search_id FROM search_answers)) AS n_empty,
       count(chosen_concept_id) AS n_chosen,
       count(*) FILTER (a.position = 1) AS n_first,
       count(a.position) AS n_found,
       avg(coalesce(1 / a.position, 0)) FILTER (chosen_concept_id IS NOT NULL)
           AS mean_reciprocal_rank
FROM search_log s
LEFT JOIN search_answers a ON a.search_id = s.search_id AND a.concept_id = s.chosen_concept_id
GROUP BY 1
