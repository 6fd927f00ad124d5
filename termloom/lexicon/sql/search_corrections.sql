SELECT * FROM word_corrections
