SELECT concept_id, ancestor_id, 'gained' AS change_kind
FROM next_ancestry ANTI JOIN ancestry USING (concept_id, ancestor_id)
UNION ALL
SELECT concept_id, ancestor_id, 'lost'
FROM ancestry ANTI JOIN next_ancestry USING (concept_id, ancestor_id)
