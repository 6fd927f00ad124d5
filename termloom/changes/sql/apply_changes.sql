SELECT * EXCLUDE (effective_time, changed_at) FROM updated_rows
