SELECT search_id,
       (row_number() OVER (PARTITION BY search_id
                           ORDER BY n_words DESC, round(score, 6) DESC, concept_id))::INT AS position,
       concept_id, n_words, score
FROM (SELECT search_id, concept_id, count(*)::INT AS n_words, sum(weight) AS score
      FROM (SELECT DISTINCT search_id, lc, coalesce(correction, word) AS word
            FROM (SELECT search_id, lc, unnest(words) AS word FROM worded_searches)
            LEFT JOIN word_corrections USING (lc, word))
      JOIN word_postings USING (lc, word) GROUP BY ALL)
QUALIFY position <= 10
