SELECT * FROM clean_library
