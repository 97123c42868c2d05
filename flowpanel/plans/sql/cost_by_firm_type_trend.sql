SELECT
    year,
    firm_type,
    count(*) AS quotes,
    count(total_cost_pct) AS priced_quotes,
    avg(total_cost_pct) AS total_cost_pct,
    avg(fx_margin) AS fx_margin
FROM clean_quotes
GROUP BY year, firm_type
