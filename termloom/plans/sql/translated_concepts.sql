SELECT * FROM translated_ids
