WITH phrases AS (
    SELECT lc, words AS phrase, min(concept_id) AS mentioned_id FROM worded_terms
    WHERE type_id = 'synonym' AND len(words) > 1
    GROUP BY lc, words HAVING count(DISTINCT concept_id) = 1),
texts AS (
    SELECT concept_id, definition_id, lc, words, unnest(list_distinct(words)) AS word
    FROM (SELECT *, regexp_extract_all(lower(term), '[\p{L}\p{N}]+') AS words FROM definition_rows))
SELECT concept_id, definition_id, t.lc, mentioned_id, max(len(phrase))::INTEGER AS n_words
FROM texts t JOIN phrases p ON p.lc = t.lc AND p.phrase[1] = t.word
WHERE mentioned_id <> concept_id
  AND contains(' ' || array_to_string(words, ' ') || ' ',
               ' ' || array_to_string(phrase, ' ') || ' ')
GROUP BY ALL
