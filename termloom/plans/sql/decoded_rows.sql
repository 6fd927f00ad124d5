SELECT * EXCLUDE (family) FROM decoded
