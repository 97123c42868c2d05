, quote_checks AS (
    SELECT
        q.line_no,
        NOT coalesce(instr(q.period, '_') > 0 AND TRY_CAST(split_part(q.period, '_', 1) AS INTEGER) IS NOT NULL, false) AS bad_period,
        (q.source_code IS NULL OR q.destination_code IS NULL) AS missing_code,
        coalesce(
            (q.source_code IS NOT NULL AND NOT regexp_full_match(q.source_code, '[A-Z]{3}[0-9]*'))
            OR (q.destination_code IS NOT NULL AND NOT regexp_full_match(q.destination_code, '[A-Z]{3}[0-9]*')),
            false
        ) AS code_format,
        (q.access_point IS NOT NULL AND g.access_point IS NULL) AS unlisted_access,
        coalesce(q.cc2_lcu_amount = 0, false) OR coalesce(q.cc2_lcu_fx_rate = 0, false) AS zero_divisor,
        coalesce(isnan(q.cc2_lcu_amount), false) OR coalesce(isnan(q.cc2_denomination_amount), false)
            OR coalesce(isnan(q.cc2_lcu_fee), false) OR coalesce(isnan(q.cc2_lcu_fx_rate), false)
            OR coalesce(isnan(q.cc2_fx_margin), false) OR coalesce(isnan(q.cc2_total_cost_pct), false)
            OR coalesce(isnan(q.inter_lcu_bank_fx), false) AS nan_value
    FROM price_quotes q
    LEFT JOIN access_point_groups g ON q.access_point = g.access_point
)
SELECT line_no, 'bad_period' AS reason FROM quote_checks WHERE bad_period
UNION ALL SELECT line_no, 'missing_code' FROM quote_checks WHERE missing_code
UNION ALL SELECT line_no, 'code_format' FROM quote_checks WHERE code_format
UNION ALL SELECT line_no, 'unlisted_access' FROM quote_checks WHERE unlisted_access
UNION ALL SELECT line_no, 'zero_divisor' FROM quote_checks WHERE zero_divisor
UNION ALL SELECT line_no, 'nan_value' FROM quote_checks WHERE nan_value
