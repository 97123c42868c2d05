-- The study's derived tables as DuckDB common table expressions over the raw
-- tables matrix_cells, indicator_rows, price_quotes, region_members and
-- access_point_groups. Each query's own SQL continues this WITH clause.
WITH
edges AS (
    SELECT
        file_name,
        sheet_row,
        sheet_col,
        CASE
            WHEN starts_with(file_name, 'bilateralremittancematrix') THEN 'remittance'
            WHEN starts_with(file_name, 'bilateralmigrationmatrix') THEN 'migration'
        END AS kind,
        CASE
            WHEN starts_with(file_name, 'bilateralremittancematrix')
                THEN TRY_CAST(substr(file_name, 26, 4) AS INTEGER)
            WHEN starts_with(file_name, 'bilateralmigrationmatrix')
                THEN CASE
                    WHEN TRY_CAST(substr(file_name, 25, 4) AS INTEGER) = 2013 THEN 2014
                    ELSE TRY_CAST(substr(file_name, 25, 4) AS INTEGER)
                END
        END AS year,
        sender_name,
        sender_code,
        receiver_header AS receiver_name,
        CASE
            WHEN regexp_full_match(trim(cell_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(cell_text) AS DOUBLE)
        END AS value
    FROM matrix_cells
    WHERE sender_code IS NOT NULL
),
lookup AS (
    SELECT DISTINCT sender_name AS receiver_name, sender_code AS receiver_code
    FROM matrix_cells
    WHERE starts_with(file_name, 'bilateralremittancematrix')
      AND TRY_CAST(substr(file_name, 26, 4) AS INTEGER) = 2017
      AND sender_code IS NOT NULL
),
flows AS (
    SELECT e.sender_name, e.sender_code, e.receiver_name, l.receiver_code, e.year, e.value AS amount
    FROM edges e
    LEFT JOIN lookup l ON e.receiver_name = l.receiver_name
    WHERE e.kind = 'remittance'
),
stock AS (
    SELECT sender_name, sender_code, receiver_name, year, value AS migrant_stock
    FROM edges
    WHERE kind = 'migration'
),
kept_indicator_years AS (
    SELECT
        country_name, country_code, indicator_name,
        yr_2000, yr_2001, yr_2002, yr_2003, yr_2004, yr_2005, yr_2006, yr_2007, yr_2008, yr_2009,
        yr_2010, yr_2011, yr_2012, yr_2013, yr_2014, yr_2015, yr_2016, yr_2017, yr_2018, yr_2019
    FROM indicator_rows
    WHERE indicator_name IN (
        'GDP growth (annual %)',
        'Domestic credit to private sector (% of GDP)',
        'Official exchange rate (LCU per US$, period average)',
        'Real effective exchange rate index (2010 = 100)',
        'Account ownership at a financial institution or with a mobile-money-service provider (% of population ages 15+)',
        'Inflation, consumer prices (annual %)',
        'Deposit interest rate (%)',
        'Population, total',
        'GDP (current US$)'
    )
),
indicator_long AS (
    SELECT
        country_name,
        country_code,
        indicator_name,
        CAST(substr(year_column, 4, 4) AS INTEGER) AS year,
        CAST(value AS DOUBLE) AS value
    FROM kept_indicator_years
    UNPIVOT INCLUDE NULLS (
        value FOR year_column IN (
            yr_2000, yr_2001, yr_2002, yr_2003, yr_2004, yr_2005, yr_2006, yr_2007, yr_2008, yr_2009,
            yr_2010, yr_2011, yr_2012, yr_2013, yr_2014, yr_2015, yr_2016, yr_2017, yr_2018, yr_2019
        )
    )
),
indicators AS (
    SELECT
        country_name,
        country_code,
        year,
        max(CASE WHEN indicator_name = 'GDP growth (annual %)' THEN value END) AS gdp_growth,
        max(CASE WHEN indicator_name = 'Domestic credit to private sector (% of GDP)' THEN value END) AS credit_to_gdp,
        max(CASE WHEN indicator_name = 'Official exchange rate (LCU per US$, period average)' THEN value END) AS official_fx_rate,
        max(CASE WHEN indicator_name = 'Real effective exchange rate index (2010 = 100)' THEN value END) AS reer,
        max(CASE WHEN indicator_name = 'Account ownership at a financial institution or with a mobile-money-service provider (% of population ages 15+)' THEN value END) AS account_ownership,
        max(CASE WHEN indicator_name = 'Inflation, consumer prices (annual %)' THEN value END) AS inflation,
        max(CASE WHEN indicator_name = 'Deposit interest rate (%)' THEN value END) AS interest_rate,
        max(CASE WHEN indicator_name = 'Population, total' THEN value END) AS population,
        max(CASE WHEN indicator_name = 'GDP (current US$)' THEN value END) AS gdp
    FROM indicator_long
    GROUP BY country_name, country_code, year
),
clean_quotes AS (
    SELECT
        q.line_no,
        q.file_name,
        CASE WHEN instr(q.period, '_') > 0 THEN TRY_CAST(split_part(q.period, '_', 1) AS INTEGER) END AS year,
        q.source_code AS sender_code,
        q.destination_code AS receiver_code,
        q.firm_type,
        q.payment_instrument,
        q.access_point,
        coalesce(g.category, q.access_point) AS access_category,
        CASE WHEN q.access_point IN ('Mobile phone', 'on mobile phone') THEN 1 ELSE 0 END AS mobile_flag,
        CASE WHEN q.access_point IN ('Agent,Internet,Mobile phone') THEN 1 ELSE 0 END AS multi_access_flag,
        q.speed_actual AS speed,
        CASE WHEN isnan(q.cc2_lcu_amount) THEN NULL ELSE q.cc2_lcu_amount END AS send_amount,
        CASE WHEN isnan(q.cc2_denomination_amount) THEN NULL ELSE q.cc2_denomination_amount END AS denomination_amount,
        q.cc2_lcu_code AS currency_code,
        CASE WHEN isnan(q.cc2_lcu_fee) THEN NULL ELSE q.cc2_lcu_fee END AS fee,
        CASE WHEN isnan(q.cc2_lcu_fx_rate) THEN NULL ELSE q.cc2_lcu_fx_rate END AS fx_rate,
        CASE WHEN isnan(q.cc2_fx_margin) THEN NULL ELSE q.cc2_fx_margin END AS fx_margin,
        CASE WHEN isnan(q.cc2_total_cost_pct) THEN NULL ELSE q.cc2_total_cost_pct END AS total_cost_pct,
        CASE WHEN isnan(q.inter_lcu_bank_fx) THEN NULL ELSE q.inter_lcu_bank_fx END AS bank_fx_rate,
        q.transparent,
        q.receiving_network_coverage AS network_coverage,
        q.pickup_method,
        q.corridor
    FROM price_quotes q
    LEFT JOIN access_point_groups g ON q.access_point = g.access_point
),
annual_costs AS (
    SELECT
        year,
        sender_code,
        receiver_code,
        first(firm_type ORDER BY file_name, line_no) AS firm_type,
        first(payment_instrument ORDER BY file_name, line_no) AS payment_instrument,
        first(speed ORDER BY file_name, line_no) AS speed,
        avg(send_amount) AS send_amount,
        avg(denomination_amount) AS denomination_amount,
        first(currency_code ORDER BY file_name, line_no) AS currency_code,
        avg(fee) AS fee,
        avg(fx_rate) AS fx_rate,
        avg(fx_margin) AS fx_margin,
        avg(total_cost_pct) AS total_cost_pct,
        avg(bank_fx_rate) AS bank_fx_rate,
        first(transparent ORDER BY file_name, line_no) AS transparent,
        first(network_coverage ORDER BY file_name, line_no) AS network_coverage,
        first(pickup_method ORDER BY file_name, line_no) AS pickup_method,
        first(corridor ORDER BY file_name, line_no) AS corridor,
        first(access_point ORDER BY file_name, line_no) AS access_point,
        last(access_category ORDER BY file_name, line_no) AS access_category,
        avg(mobile_flag) AS mobile_share,
        avg(multi_access_flag) AS multi_access_share
    FROM clean_quotes
    GROUP BY year, sender_code, receiver_code
),
regional_panel AS (
    SELECT
        f.sender_name, f.sender_code, f.receiver_name, f.receiver_code, f.year, f.amount,
        s.migrant_stock,
        si.country_name AS country_name_sender,
        si.gdp_growth AS gdp_growth_sender,
        si.credit_to_gdp AS credit_to_gdp_sender,
        si.official_fx_rate AS official_fx_rate_sender,
        si.reer AS reer_sender,
        si.account_ownership AS account_ownership_sender,
        si.inflation AS inflation_sender,
        si.interest_rate AS interest_rate_sender,
        si.population AS population_sender,
        si.gdp AS gdp_sender,
        ri.country_name AS country_name_receiver,
        ri.gdp_growth AS gdp_growth_receiver,
        ri.credit_to_gdp AS credit_to_gdp_receiver,
        ri.official_fx_rate AS official_fx_rate_receiver,
        ri.reer AS reer_receiver,
        ri.account_ownership AS account_ownership_receiver,
        ri.inflation AS inflation_receiver,
        ri.interest_rate AS interest_rate_receiver,
        ri.population AS population_receiver,
        ri.gdp AS gdp_receiver,
        c.firm_type, c.payment_instrument, c.speed, c.send_amount, c.denomination_amount,
        c.currency_code, c.fee, c.fx_rate, c.fx_margin, c.total_cost_pct, c.bank_fx_rate,
        c.transparent, c.network_coverage, c.pickup_method, c.corridor, c.access_point,
        c.access_category, c.mobile_share, c.multi_access_share,
        CASE
            WHEN f.sender_code IN (SELECT country_code FROM region_members) THEN 'Sub-Saharan Africa'
            ELSE 'Rest of the World'
        END AS origin,
        coalesce(c.matched, false) AS has_costs
    FROM flows f
    LEFT JOIN stock s
        ON s.sender_name IS NOT DISTINCT FROM f.sender_name
       AND s.sender_code IS NOT DISTINCT FROM f.sender_code
       AND s.receiver_name IS NOT DISTINCT FROM f.receiver_name
       AND s.year IS NOT DISTINCT FROM f.year
    LEFT JOIN indicators si
        ON si.country_code IS NOT DISTINCT FROM f.sender_code
       AND si.year IS NOT DISTINCT FROM f.year
    LEFT JOIN indicators ri
        ON ri.country_code IS NOT DISTINCT FROM f.receiver_code
       AND ri.year IS NOT DISTINCT FROM f.year
    LEFT JOIN (SELECT *, true AS matched FROM annual_costs) c
        ON c.sender_code IS NOT DISTINCT FROM f.sender_code
       AND c.receiver_code IS NOT DISTINCT FROM f.receiver_code
       AND c.year IS NOT DISTINCT FROM f.year
    WHERE f.receiver_code IN (SELECT country_code FROM region_members)
),
model_panel AS (
    SELECT
        * EXCLUDE (has_costs),
        CASE WHEN send_amount <> 0 THEN fee / send_amount END AS fee_ratio,
        CASE WHEN fx_rate <> 0 AND bank_fx_rate / fx_rate > 0 THEN ln(bank_fx_rate / fx_rate) END AS fx_premium,
        sender_code || receiver_code AS corridor_id
    FROM regional_panel
)
