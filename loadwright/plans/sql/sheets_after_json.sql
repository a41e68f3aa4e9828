SELECT * FROM mapping_rows
