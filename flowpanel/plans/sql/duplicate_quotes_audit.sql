, quote_sets AS (
    SELECT
        line_no,
        min(line_no) OVER (PARTITION BY file_name, period, source_code, source_name, destination_code,
            destination_name, firm_name, firm_type, payment_instrument, access_point, speed_actual,
            cc2_lcu_amount, cc2_denomination_amount, cc2_lcu_code, cc2_lcu_fee, cc2_lcu_fx_rate,
            cc2_fx_margin, cc2_total_cost_pct, inter_lcu_bank_fx, transparent,
            receiving_network_coverage, pickup_method, corridor) AS first_line_no
    FROM price_quotes
)
SELECT line_no, first_line_no FROM quote_sets WHERE line_no <> first_line_no
