SELECT * FROM relation_rows
