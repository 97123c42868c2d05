, costs AS (
    SELECT
        source_code, destination_code, firm_name,
        CASE WHEN NOT isnan(cc2_denomination_amount) THEN cc2_denomination_amount END AS sent,
        CAST(substr(period, 1, 4) AS INTEGER) AS year,
        CAST(substr(period, 6, 1) AS INTEGER) AS quarter,
        avg(cc2_total_cost_pct) AS cost
    FROM price_quotes
    WHERE regexp_full_match(period, '[0-9]{4}_[1-4]Q')
      AND cc2_total_cost_pct IS NOT NULL AND NOT isnan(cc2_total_cost_pct)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        lag(cost) OVER service AS previous,
        year * 4 + quarter - lag(year * 4 + quarter) OVER service AS quarters
    FROM costs
    WINDOW service AS (PARTITION BY source_code, destination_code, firm_name, sent ORDER BY year, quarter)
)
SELECT
    source_code AS sender_code, destination_code AS receiver_code, firm_name, sent AS denomination_amount,
    year, quarter, cost AS cost_pct, previous AS previous_cost_pct, cost - previous AS rise
FROM compared
WHERE cost - previous > 2 AND quarters <= 4
