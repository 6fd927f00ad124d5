WITH RECURSIVE name_words AS (
    SELECT DISTINCT concept_id, lc, unnest(regexp_extract_all(lower(term), '[\p{L}\p{N}]+')) AS word
    FROM preferred_names),
meetings AS (
    SELECT concept_id, e.word AS word_en, n.word AS word_nb
    FROM name_words e JOIN name_words n USING (concept_id) WHERE e.lc = 'en-US' AND n.lc = 'nb'),
model (iteration, word_en, word_nb, probability) AS (
    SELECT DISTINCT 0, word_en, word_nb, 1::DOUBLE FROM meetings
    UNION ALL
    SELECT iteration + 1, word_en, word_nb, sum(share) / sum(sum(share)) OVER (PARTITION BY word_en)
    FROM (SELECT *, probability / sum(probability) OVER (PARTITION BY concept_id, word_nb) AS share
          FROM meetings JOIN model USING (word_en, word_nb) WHERE iteration < 5)
    GROUP BY iteration, word_en, word_nb)
SELECT word_en, word_nb, probability FROM model WHERE iteration = 5
