SELECT access_category, year, avg(total_cost_pct) AS total_cost_pct
FROM regional_panel
GROUP BY access_category, year
