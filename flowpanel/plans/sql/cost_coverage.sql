SELECT
    year,
    origin,
    count(*) AS rows,
    count(*) FILTER (WHERE has_costs) AS rows_with_costs,
    count(*) FILTER (WHERE NOT has_costs) AS rows_without_costs,
    count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM regional_panel
GROUP BY year, origin
