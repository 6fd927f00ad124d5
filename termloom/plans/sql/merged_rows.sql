SELECT * EXCLUDE (family) FROM merged
