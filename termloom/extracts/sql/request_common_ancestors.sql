WITH starts AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_starts
    FROM listed WHERE concept_id IN (FROM live_ids)),
covering AS (
    SELECT request_id, ancestor_id, max(distance) AS max_distance
    FROM starts JOIN lineage USING (concept_id)
    GROUP BY request_id, ancestor_id, n_starts HAVING count(*) = n_starts),
strictly_below AS (
    SELECT concept_id, ancestor_id FROM ancestry
    EXCEPT
    SELECT ancestor_id, concept_id FROM ancestry)
SELECT * FROM covering c
WHERE NOT EXISTS (SELECT 1 FROM covering o JOIN strictly_below s ON s.concept_id = o.ancestor_id
                  WHERE o.request_id = c.request_id AND s.ancestor_id = c.ancestor_id)
