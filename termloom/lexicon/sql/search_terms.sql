SELECT * FROM search_answers
