SELECT * FROM word_postings
