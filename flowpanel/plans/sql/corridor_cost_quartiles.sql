SELECT
    year,
    sender_code,
    receiver_code,
    quantile_cont(total_cost_pct, 0.25) AS p25_total_cost_pct,
    quantile_cont(total_cost_pct, 0.5) AS median_total_cost_pct,
    quantile_cont(total_cost_pct, 0.75) AS p75_total_cost_pct
FROM clean_quotes
WHERE total_cost_pct IS NOT NULL
GROUP BY year, sender_code, receiver_code
