SELECT * FROM official_names
