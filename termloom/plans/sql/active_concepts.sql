SELECT * FROM live_ids
