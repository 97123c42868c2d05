, model_terms AS (
    SELECT
        corridor_id,
        year,
        CASE WHEN amount > -1 THEN ln(1 + amount) END AS y,
        CASE WHEN migrant_stock > -1 THEN ln(1 + migrant_stock) END AS log1p_migrant_stock,
        fee_ratio, fx_margin, fx_premium, total_cost_pct, account_ownership_sender, access_category,
        gdp_growth_sender, gdp_growth_receiver, inflation_receiver, inflation_sender,
        interest_rate_receiver, interest_rate_sender
    FROM model_panel
),
base_rows AS (
    SELECT *,
        (access_category IS NOT NULL AND gdp_growth_sender IS NOT NULL AND gdp_growth_receiver IS NOT NULL
         AND inflation_receiver IS NOT NULL AND inflation_sender IS NOT NULL
         AND interest_rate_receiver IS NOT NULL AND interest_rate_sender IS NOT NULL) AS has_controls
    FROM model_terms
    WHERE corridor_id IS NOT NULL AND y IS NOT NULL
      AND account_ownership_sender IS NOT NULL AND log1p_migrant_stock IS NOT NULL
)
SELECT 'model_fee_margin' AS model, corridor_id, year, y FROM base_rows
WHERE fee_ratio IS NOT NULL AND fx_margin IS NOT NULL
UNION ALL
SELECT 'model_fee_premium', corridor_id, year, y FROM base_rows
WHERE fee_ratio IS NOT NULL AND fx_premium IS NOT NULL
UNION ALL
SELECT 'model_total_cost', corridor_id, year, y FROM base_rows
WHERE total_cost_pct IS NOT NULL
UNION ALL
SELECT 'model_fee_margin_controls', corridor_id, year, y FROM base_rows
WHERE fee_ratio IS NOT NULL AND fx_margin IS NOT NULL AND has_controls
UNION ALL
SELECT 'model_fee_premium_controls', corridor_id, year, y FROM base_rows
WHERE fee_ratio IS NOT NULL AND fx_premium IS NOT NULL AND has_controls
UNION ALL
SELECT 'model_total_cost_controls', corridor_id, year, y FROM base_rows
WHERE total_cost_pct IS NOT NULL AND has_controls
