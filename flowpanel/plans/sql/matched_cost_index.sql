, services AS (
    SELECT
        CAST(substr(period, 1, 4) AS INTEGER) AS year,
        CAST(substr(period, 6, 1) AS INTEGER) AS quarter,
        source_code, destination_code, firm_name,
        CASE WHEN NOT isnan(cc2_denomination_amount) THEN cc2_denomination_amount END AS sent,
        avg(cc2_total_cost_pct) AS cost
    FROM price_quotes
    WHERE regexp_full_match(period, '[0-9]{4}_[1-4]Q')
      AND cc2_total_cost_pct IS NOT NULL AND NOT isnan(cc2_total_cost_pct)
    GROUP BY ALL
),
quarters AS (
    SELECT
        a.year, a.quarter,
        count(*) AS services,
        avg(a.cost) AS mean_cost_pct,
        count(b.cost) AS matched,
        avg(a.cost - b.cost) AS matched_change
    FROM services a
    LEFT JOIN services b
        ON b.year * 4 + b.quarter + 1 = a.year * 4 + a.quarter
       AND a.source_code IS NOT DISTINCT FROM b.source_code
       AND a.destination_code IS NOT DISTINCT FROM b.destination_code
       AND a.firm_name IS NOT DISTINCT FROM b.firm_name
       AND a.sent IS NOT DISTINCT FROM b.sent
    GROUP BY a.year, a.quarter
)
SELECT
    *,
    first_value(mean_cost_pct) OVER (ORDER BY year, quarter)
        + sum(coalesce(matched_change, 0)) OVER (ORDER BY year, quarter) AS matched_level
FROM quarters
