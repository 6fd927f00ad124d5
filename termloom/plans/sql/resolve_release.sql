SELECT * EXCLUDE (family)
FROM (SELECT * FROM in_force WHERE family = 'concept'
      UNION ALL SELECT * FROM kept_text
      UNION ALL SELECT * EXCLUDE (lc) FROM kept_members
      UNION ALL SELECT * FROM kept_edges)
