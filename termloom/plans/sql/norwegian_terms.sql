SELECT * EXCLUDE (english) FROM term_rows WHERE NOT english
