SELECT * FROM annual_costs
