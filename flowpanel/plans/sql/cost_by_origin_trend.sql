SELECT
    origin,
    year,
    count(*) AS priced_rows,
    avg(total_cost_pct) AS total_cost_pct,
    avg(fx_margin) AS fx_margin
FROM regional_panel
WHERE total_cost_pct IS NOT NULL
GROUP BY origin, year
