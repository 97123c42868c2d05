SELECT * EXCLUDE (has_costs) FROM regional_panel
