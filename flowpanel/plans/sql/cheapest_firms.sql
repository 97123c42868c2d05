, firms AS (
    SELECT
        CAST(substr(period, 1, 4) AS INTEGER) AS year,
        CAST(substr(period, 6, 1) AS INTEGER) AS quarter,
        source_code AS sender_code,
        destination_code AS receiver_code,
        CASE WHEN NOT isnan(cc2_denomination_amount) THEN cc2_denomination_amount END AS denomination_amount,
        firm_name,
        min(cc2_total_cost_pct) AS cost
    FROM price_quotes
    WHERE regexp_full_match(period, '[0-9]{4}_[1-4]Q')
      AND cc2_total_cost_pct IS NOT NULL AND NOT isnan(cc2_total_cost_pct)
    GROUP BY ALL
)
SELECT
    year, quarter, sender_code, receiver_code, denomination_amount,
    count(*) AS firms,
    first(firm_name ORDER BY cost, firm_name) AS cheapest_firm,
    min(cost) AS lowest_cost_pct,
    list_avg(list(cost ORDER BY cost)[1:3]) AS cheapest_three_pct,
    avg(cost) AS mean_cost_pct
FROM firms
GROUP BY ALL
