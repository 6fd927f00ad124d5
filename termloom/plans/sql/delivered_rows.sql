SELECT * EXCLUDE (family, effective_time) FROM raw_rows
