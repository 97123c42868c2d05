, priced AS (
    SELECT * FROM annual_costs WHERE total_cost_pct IS NOT NULL AND year IS NOT NULL
)
, trend AS (
    SELECT
        sender_code,
        receiver_code,
        count(*) AS priced_years,
        avg(total_cost_pct) AS mean_total_cost_pct,
        min(year) AS first_year,
        max(year) AS last_year,
        arg_min(total_cost_pct, year) AS first_total_cost_pct,
        arg_max(total_cost_pct, year) AS last_total_cost_pct
    FROM priced
    GROUP BY sender_code, receiver_code
)
SELECT
    sender_code,
    receiver_code,
    priced_years,
    first_year,
    last_year,
    mean_total_cost_pct,
    first_total_cost_pct,
    last_total_cost_pct,
    last_total_cost_pct - first_total_cost_pct AS change_pct_points
FROM trend
WHERE priced_years >= 2
