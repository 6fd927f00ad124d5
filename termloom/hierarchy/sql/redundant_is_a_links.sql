SELECT l.child_id AS concept_id, l.parent_id, min(other.parent_id) AS via_id
FROM is_a_links l
JOIN is_a_links other ON other.child_id = l.child_id
JOIN ancestry a ON a.concept_id = other.parent_id AND a.ancestor_id = l.parent_id
WHERE l.child_id <> l.parent_id AND other.child_id <> other.parent_id
GROUP BY l.child_id, l.parent_id
