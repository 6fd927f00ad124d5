SELECT * FROM eligible_ids
