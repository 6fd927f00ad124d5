SELECT * EXCLUDE (english) FROM next_term_rows
