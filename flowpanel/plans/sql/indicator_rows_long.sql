SELECT * FROM indicator_long
