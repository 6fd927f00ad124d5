WITH RECURSIVE steps AS (FROM is_a_links WHERE child_id <> parent_id),
paths (concept_id, breadcrumb) USING KEY (concept_id) AS (
    SELECT DISTINCT parent_id, [parent_id] FROM steps
    WHERE parent_id NOT IN (SELECT child_id FROM steps)
    UNION ALL
    SELECT child_id, min(list_append(p.breadcrumb, child_id))
    FROM paths p JOIN steps ON parent_id = p.concept_id
    ANTI JOIN recurring.paths seen ON seen.concept_id = child_id
    GROUP BY child_id)
SELECT concept_id, breadcrumb[1] AS root_id, (len(breadcrumb) - 1)::INTEGER AS depth, breadcrumb
FROM live_ids LEFT JOIN paths USING (concept_id)
