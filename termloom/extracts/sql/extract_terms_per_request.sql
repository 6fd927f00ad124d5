SELECT request_id, concept_id, term_id, term, lc, type_id, acceptability_id, acceptability_id_gp
FROM extract_requests JOIN run_rows ON run = request_id::VARCHAR
WHERE output_table = 'terms'
UNION ALL
SELECT request_id, t.* EXCLUDE (english) FROM extract_requests, term_rows t
WHERE coalesce(id_filter, '') = '' AND coalesce(concept_limit, 0) = 0
