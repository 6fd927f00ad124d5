WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS degree
    FROM (SELECT DISTINCT source_id, destination_id FROM in_force
          WHERE source_id <> destination_id
            AND source_id IN (FROM live_ids) AND destination_id IN (FROM live_ids))),
scores (iteration, concept_id, score) AS (
    SELECT 0, concept_id, 1 / count(*) OVER () FROM live_ids
    UNION ALL
    (WITH previous AS (FROM scores),
     received AS (
         SELECT destination_id AS concept_id, sum(score / degree) AS amount
         FROM previous JOIN edges ON source_id = concept_id GROUP BY destination_id),
     unspent AS (
         SELECT coalesce(sum(score), 0) AS spare
         FROM previous ANTI JOIN edges ON source_id = concept_id)
     SELECT iteration + 1, concept_id,
            0.15 / count(*) OVER () + 0.85 * (coalesce(amount, 0) + spare / count(*) OVER ())
     FROM previous LEFT JOIN received USING (concept_id), unspent
     WHERE iteration < 20))
SELECT concept_id, score FROM scores WHERE iteration = 20
