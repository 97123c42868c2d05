SELECT * FROM clean_quotes
