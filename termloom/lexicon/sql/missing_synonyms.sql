WITH choices AS (
    SELECT lc, words, chosen_concept_id AS concept_id, count(*) AS n_searches,
           count(*) / sum(count(*)) OVER (PARTITION BY lc, words) AS choice_share
    FROM worded_searches
    WHERE lc IN ('nb', 'nn', 'en-GB', 'en-US') AND len(words) > 0
      AND chosen_concept_id IN (FROM eligible_ids)
    GROUP BY lc, words, chosen_concept_id)
SELECT lc, array_to_string(words, ' ') AS wording, concept_id,
       list_sort(list(DISTINCT word)) AS new_words, n_searches, choice_share
FROM (SELECT *, unnest(words) AS word FROM choices)
ANTI JOIN word_postings USING (lc, word, concept_id)
GROUP BY ALL
