SELECT * EXCLUDE (run) FROM run_rows WHERE run = 'lists'
UNION ALL
SELECT * FROM flat_rows WHERE NOT EXISTS (FROM listed)
