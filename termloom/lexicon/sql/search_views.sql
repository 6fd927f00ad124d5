-- The word index, and the answer to each search of the log.

CREATE VIEW word_postings AS
SELECT lc, word, concept_id, n_terms, count(*) OVER (PARTITION BY lc, word) AS n_concepts,
       n_terms * ln(1 + count(DISTINCT concept_id) OVER (PARTITION BY lc) / n_concepts) AS weight
FROM (SELECT lc, word, concept_id, count(DISTINCT term_id) AS n_terms
      FROM (SELECT *, unnest(words) AS word FROM worded_terms) GROUP BY ALL);

CREATE VIEW worded_searches AS
SELECT *, regexp_extract_all(lower(search_text), '[\p{L}\p{N}]+') AS words FROM search_log;

CREATE VIEW search_answers AS
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id
                           ORDER BY n_words DESC, round(score, 6) DESC, concept_id))::INT AS position,
       concept_id, n_words, score
FROM (SELECT search_id, concept_id, count(*)::INT AS n_words, sum(weight) AS score
      FROM (SELECT DISTINCT search_id, lc, unnest(words) AS word FROM worded_searches)
      JOIN word_postings USING (lc, word) GROUP BY ALL)
QUALIFY position <= 10;

CREATE VIEW word_corrections AS
SELECT lc, word, correction, if(is_slip, 'slip', 'completion') AS kind, n_searches
FROM (SELECT *, list_bool_or([left(word, n - 1) = left(correction, n - 1) AND (
                    word[n + 1:] IN (correction[n + 1:], correction[n:])
                    OR word[n:] = correction[n + 1:]
                    OR word[n:] = correction[n + 1] || correction[n] || correction[n + 2:])
                  FOR n IN range(1, length(word) + 2)]) AS is_slip
      FROM (SELECT lc, word, count(DISTINCT search_id) AS n_searches
            FROM (SELECT search_id, lc, unnest(words) AS word FROM worded_searches)
            ANTI JOIN word_postings USING (lc, word)
            WHERE regexp_full_match(word, '\p{L}{4,64}') GROUP BY ALL)
      JOIN (SELECT DISTINCT lc, word AS correction, n_concepts FROM word_postings
            WHERE regexp_full_match(word, '\p{L}{4,64}')) USING (lc))
WHERE is_slip OR starts_with(correction, word)
QUALIFY row_number() OVER (PARTITION BY lc, word
                           ORDER BY is_slip DESC, n_concepts DESC, correction) = 1;
