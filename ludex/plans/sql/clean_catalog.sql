SELECT * FROM clean_catalog
