SELECT * FROM ancestry
