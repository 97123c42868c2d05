SELECT * FROM flows
