SELECT * EXCLUDE (english) FROM term_rows WHERE english
