SELECT * EXCLUDE (english) FROM definition_rows WHERE NOT english
