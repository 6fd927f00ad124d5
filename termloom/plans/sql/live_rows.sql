SELECT * EXCLUDE (family) FROM in_force
