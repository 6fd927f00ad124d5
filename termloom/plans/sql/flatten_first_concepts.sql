SELECT * EXCLUDE (run) FROM run_rows WHERE run = 'first'
