SELECT * FROM trusted_catalog
