SELECT * EXCLUDE (english) FROM definition_rows
