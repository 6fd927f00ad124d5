SELECT * EXCLUDE (english) FROM term_rows
