SELECT * FROM flat_rows
